"""Column expressions shared by the rate analytics.

Everything here returns a ``Column`` so that it stays inside Spark's generated
code; nothing is evaluated in Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pairs quoted against USD, in the order of the rate table's columns.
PAIRS = """
USDAED USDAFN USDALL USDAMD USDANG USDAOA USDARS USDAUD USDAWG USDAZN USDBAM USDBBD USDBDT USDBGN USDBHD USDBIF
USDBMD USDBND USDBOB USDBRL USDBSD USDBTC USDBTN USDBWP USDBYN USDBYR USDBZD USDCAD USDCDF USDCHF USDCLF USDCLP
USDCNH USDCNY USDCOP USDCRC USDCUC USDCUP USDCVE USDCZK USDDJF USDDKK USDDOP USDDZD USDEGP USDERN USDETB USDEUR
USDFJD USDFKP USDGBP USDGEL USDGGP USDGHS USDGIP USDGMD USDGNF USDGTQ USDGYD USDHKD USDHNL USDHRK USDHTG USDHUF
USDIDR USDILS USDIMP USDINR USDIQD USDIRR USDISK USDJEP USDJMD USDJOD USDJPY USDKES USDKGS USDKHR USDKMF USDKPW
USDKRW USDKWD USDKYD USDKZT USDLAK USDLBP USDLKR USDLRD USDLSL USDLTL USDLVL USDLYD USDMAD USDMDL USDMGA USDMKD
USDMMK USDMNT USDMOP USDMRU USDMUR USDMVR USDMWK USDMXN USDMYR USDMZN USDNAD USDNGN USDNIO USDNOK USDNPR USDNZD
USDOMR USDPAB USDPEN USDPGK USDPHP USDPKR USDPLN USDPYG USDQAR USDRON USDRSD USDRUB USDRWF USDSAR USDSBD USDSCR
USDSDG USDSEK USDSGD USDSHP USDSLE USDSLL USDSOS USDSRD USDSTD USDSVC USDSYP USDSZL USDTHB USDTJS USDTMT USDTND
USDTOP USDTRY USDTTD USDTWD USDTZS USDUAH USDUGX USDUYU USDUZS USDVES USDVND USDVUV USDWST USDXAF USDXAG USDXAU
USDXCD USDXDR USDXOF USDXPF USDYER USDZAR USDZMK USDZMW USDZWL
""".split()
# Column names of the wide rate table (lower case), in the same order as PAIRS.
PAIR_COLUMNS = [pair.lower() for pair in PAIRS]

# Slope labels of the weekly comparison.
INCREASE, DECREASE, SAME = "INCREASE", "DECREASE", "SAME"


def diff_values(val1: Column, val2: Column | None = None) -> Column:
    """``val1 - val2``; ``val2`` defaults to 0."""
    return val1 - (val2 if val2 is not None else F.lit(0))


def percent_diff_values(val1: Column, val2: Column) -> Column:
    """``(val1 - val2) / val1 * 100``; NULL when either is NULL or ``val1`` is 0.

    The weekly comparison calls it as ``(prev, curr)``, so a positive value
    means the rate fell.
    """
    return F.when(val1 != 0, (val1 - val2) / val1 * 100)


def percent_change(prev: Column, curr: Column) -> Column:
    """``(curr - prev) / prev * 100``: positive when the rate rose."""
    return F.when(prev != 0, (curr - prev) / prev * 100)


def round_half_up(col: Column, scale: int = 2, error: Column | None = None) -> Column:
    """Round to ``scale`` decimals with halves away from zero.

    ``error`` is how far the value may be off by earlier arithmetic; a value that
    lies no further below a half counts as the half.
    """
    return F.round(col if error is None else col + F.signum(col) * error, scale)


def week_start(date_col: Column) -> Column:
    """The Monday on or before the date, as a date."""
    return F.trunc(date_col, "week")


def slope_label(diff_last: Column) -> Column:
    """INCREASE when the difference is positive, DECREASE when negative, else SAME."""
    return (F.when(diff_last > 0, F.lit(INCREASE))
            .when(diff_last < 0, F.lit(DECREASE))
            .otherwise(F.lit(SAME)))


#: Relative error that a mean of exact sums, or a difference of two, may have.
MEAN_ERROR = 2.0 ** -50


def stable_mean(col: Column) -> Column:
    """Arithmetic mean of the non-NULL values of a group, NULL when there are none.

    Every value is summed in two parts, its leading 24 bits and the rest. Sums of such parts
    are exact for values of like size, so the mean does not depend on how rows are
    spread or in which order partial sums are combined.
    """
    value = col.cast("double")
    lead = F.when(F.abs(value) < 1e30, value.cast("float").cast("double")).otherwise(F.when(value.isNotNull(), 0.0))
    return F.try_divide(F.sum(lead) + F.sum(value - lead), F.count(value))


def text_array(values) -> Column:
    """A literal array of strings, built as one SQL expression."""
    return F.expr("array(" + ", ".join("'" + v.replace("'", "''") + "'" for v in values) + ")")


def double_array(expressions) -> Column:
    """An ``array<double>`` of SQL expressions (such as column names), built as one SQL expression."""
    return F.expr("array(" + ", ".join(f"CAST({e} AS DOUBLE)" for e in expressions) + ")")


def quoted(name: str) -> str:
    """A column name quoted for a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def iso_date_label(date_col: Column) -> Column:
    return F.date_format(date_col, "yyyy-MM-dd")


# Leading or trailing whitespace of any kind, non-breaking spaces included.
_PADDING = r"^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$"


def strip_padding(col: Column) -> Column:
    """The text without leading or trailing whitespace, including non-breaking spaces."""
    return F.regexp_replace(col, _PADDING, "")
