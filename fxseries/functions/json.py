"""Strict JSON tests built on Spark's VARIANT type.

``try_parse_json`` turns text into a VARIANT (NULL when the text is not valid
JSON); ``schema_of_variant`` then tells the JSON type of a value, so a string
``"true"`` is never taken for the boolean ``true`` and ``"1.5"`` never for a
number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The exact text form of a wanted date.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_json(text: Column) -> Column:
    """VARIANT of the text, NULL when it is NULL or not one valid JSON value.

    The parser stops at the end of the first value. Inside an object and inside an
    array, whatever follows it is an error, and no text fits into both but a value.
    """
    inside = F.try_parse_json(F.concat(F.lit('{"value":'), text, F.lit("}")))
    alone = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).isNotNull()
    return F.when(alone, F.try_variant_get(inside, "$.value", "variant"))


def json_type(value: Column) -> Column:
    """JSON type name of a VARIANT value (OBJECT<...>, ARRAY<...>, STRING, BOOLEAN, BIGINT, ...)."""
    return F.schema_of_variant(value)


def field(doc: Column, path: str) -> Column:
    """The VARIANT at a JSON path such as ``$.quotes.USDMXN``; NULL when absent."""
    return F.try_variant_get(doc, path, "variant")


def is_object(value: Column) -> Column:
    return F.coalesce(json_type(value).startswith("OBJECT"), F.lit(False))


def is_array(value: Column) -> Column:
    return F.coalesce(json_type(value).startswith("ARRAY"), F.lit(False))


def is_true(value: Column) -> Column:
    """True only for the JSON boolean ``true``."""
    return F.coalesce(
        (json_type(value) == "BOOLEAN") & F.try_variant_get(value, "$", "boolean"),
        F.lit(False))


def is_number(value: Column) -> Column:
    t = json_type(value)
    return F.coalesce(
        t.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL"),
        F.lit(False))


def object_entries(doc: Column, path: str) -> Column:
    """The object at ``path`` as ``map<string, variant>``; NULL when it is not an object."""
    return F.try_variant_get(doc, path, "map<string,variant>")


def number_or_null(value: Column) -> Column:
    """The value as a double when it is a JSON number, else NULL."""
    return F.when(is_number(value), F.try_variant_get(value, "$", "double"))


def is_string(value: Column) -> Column:
    return F.coalesce(json_type(value) == "STRING", F.lit(False))


def strict_iso_date(text: Column) -> Column:
    """The date named by text of the exact form YYYY-MM-DD, NULL otherwise.

    Surrounding spaces, other layouts and impossible days such as
    2021-02-30 give NULL.
    """
    return F.when(text.rlike(ISO_DATE_PATTERN) & (text.substr(1, 4) != "0000"),
                  F.try_to_date(text, "yyyy-MM-dd"))
