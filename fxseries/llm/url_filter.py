"""Allow or block web pages by their URL.

Explicit rules decide first: a rule names a host, which includes all its
subdomains, and the start of a path, and the longest rule that fits wins. All other
URLs are judged by a logistic regression on hashed character n-grams of host and
path. It is trained here from a small table of labelled URLs by gradient descent,
each step one aggregation. Training and scoring are SQL expressions throughout.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxseries.llm.frames import load

#: Rules of the site list: the verdict and the host with the start of its paths.
RULES = [
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
]
#: Invented URLs of the kinds of sites to keep and to leave out.
ALLOWED_URLS = """
https://www.city-library.test/en/2071
https://news.harbour-times.test/en/91/
https://encyclopedia.test/en/30412
http://blog.gardeners.test/de/4419.html
https://university.test/fr/12
https://docs.toolkit.test/en/3127?page=2
https://museum.test/es/85/
http://www.recipes-at-home.test/en/447
https://forum.cyclists.test/en/51482
https://weather.test/en/1029
https://www.bookshop.test/fr/614
http://m.railway.test/en/9
https://health-service.test/en/5519
https://schools.test/de/2023
https://statistics-office.test/en/18/
https://the-evening-herald.test/en/1204
https://birdwatching.test/es/31
http://www.open-science.test/en/13
https://theatre.test/en/9810
https://mountain-rescue.test/fr/4020
https://blog.northern-lights.test/en/68
https://orchestra.test/en/7188?ref=x
https://translation-notes.test/en/83
https://m.other-stories.test/en/30431
https://history-station.test/es/7
https://the-nation-today.test/en/77
https://thorntree.test/en/910
https://thistle-press.test/en/2/
https://ten-thousand-things.test/de/69
https://another-month.test/en/20199
"""
BLOCKED_URLS = """
http://best-casino.test/en/2213
https://casino-royal-slots.test/en/91
http://www.casino-winners.test/de/4410.html
https://free-spins-casino.test/fr/17
https://sports-bets.test/en/3120?page=2
http://bets-online.test/es/88/
https://free-betting.test/en/441
https://free-bets-now.test/en/52016
https://adult-videos.test/en/1022
http://m.adult-dating.test/fr/610
https://adult-x-cams.test/en/7
https://cheap-meds.test/en/5512
https://pills-online.test/de/290
http://cheap-diet-pills.test/en/18/
https://blog.cheap-pills-shop.test/en/1204
http://www.cheap-watches.test/es/31
https://spam-links.test/en/12
http://link-farm.test/en/9817
https://content-farm.test/fr/4005
https://spam-content-farm.test/en/66
https://click-ads.test/en/7120?ref=x
http://ads-server.test/en/81
https://ads-tracker.test/en/30017
https://ad-tracking.test/es/5
http://track-clicks.test/en/77
https://free-download-crack.test/en/904
http://get-rich-now.test/en/1
https://loans-fast-cash.test/de/66
http://lottery-winner.test/en/20188
"""
GRAMS = (3, 4)
BUCKETS = 2048
#: The share of pages to block that is assumed where a URL says nothing.
PRIOR = 0.1
#: A URL is blocked when that has become so much likelier than assumed.
BLOCK_FROM = 3 * PRIOR
STEPS = 25
RATE = 4.0
DECAY = 0.001


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both are empty when it is null or has no ``://``."""
    after = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, after, 1), string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, after, 2), F.lit(""))


def longest_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> tuple[Column, Column]:
    """Verdict and text of the longest rule that fits, null where none does."""
    verdict, found = F.lit(None).cast("string"), F.lit(None).cast("string")
    for given, rule in sorted(rules, key=lambda r: len(r[1])):
        name, _, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{start}")
        verdict = F.when(fits, given).otherwise(verdict)
        found = F.when(fits, rule).otherwise(found)
    return verdict, found


def _grams(text: Column, part: str) -> Column:
    """The buckets of a text's n-grams, with marks for its start and end; all digits count as one."""
    alike = F.translate(text, string.digits, "0" * 10)
    chars = F.split(F.concat(F.lit("^"), alike, F.lit("$")), "")

    def of_length(n: int) -> Column:
        starts = F.slice(chars, 1, F.greatest(F.size(chars) - (n - 1), F.lit(0)))
        return F.transform(starts, lambda char, i: F.pmod(
            F.xxhash64(F.lit(part), char, *[F.get(chars, i + k) for k in range(1, n)]), F.lit(BUCKETS)).cast("int"))

    return F.concat(*map(of_length, GRAMS))


def _probability(grams: Column, weights: list[float]) -> Column:
    """The logistic model's probability that a URL is to be blocked."""
    known = F.split(F.lit(",".join(map(repr, weights))), ",").cast("array<double>")
    total = F.aggregate(grams, F.lit(0.0), lambda total, gram: total + F.get(known, gram))
    return 1 / (1 + (1 / PRIOR - 1) * F.exp(-total / F.sqrt(F.greatest(F.size(grams), F.lit(1)))))


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The library's own labelled URLs: url and blocked (1.0 or 0.0)."""
    def listed(urls: str, blocked: float) -> DataFrame:
        return spark.range(0, 1, 1, 1).select(
            F.explode(F.split(F.lit(urls.strip()), "\n")).alias("url"), F.lit(blocked).alias("blocked"))

    return listed(ALLOWED_URLS, 0.0).union(listed(BLOCKED_URLS, 1.0))


def train(labelled: DataFrame, steps: int = STEPS) -> list[float]:
    """The weights of all n-gram buckets, from url and blocked.

    Gradient descent over all rows: each step is one aggregation that returns a
    sum for each bucket, so the table may be larger than the built-in one.
    Without rows all weights are 0, which blocks nothing.
    """
    host, path = url_parts(F.col("url"))
    grams = F.concat(_grams(host, "host"), _grams(path, "path"))
    examples = labelled.select("blocked", grams.alias("grams"))
    rows = examples.count()
    weights, speed = [0.0] * BUCKETS, [0.0] * BUCKETS
    for _ in range(steps if rows else 0):
        error = F.col("blocked") - _probability(F.col("grams"), weights)
        sums = (examples.select((error / F.sqrt(F.size("grams"))).alias("part"), F.explode("grams").alias("bucket"))
                .groupBy("bucket").agg(F.sum("part").alias("gradient")).collect())
        gradient = {r["bucket"]: r["gradient"] / rows for r in sums}
        for i, weight in enumerate(weights):
            speed[i] = 0.9 * speed[i] + gradient.get(i, 0.0) - DECAY * weight
            weights[i] = weight + RATE * speed[i]
    return weights


def judge(pages: DataFrame, labelled: DataFrame, rules: list[tuple[str, str]] | None = None,
          url: str = "url") -> DataFrame:
    """Add host, path, rule, block_probability and verdict (``allow`` or ``block``) to every row.

    A null URL has an empty host and path, which the model judges like any other.
    Columns of these names are replaced.
    """
    host, path = url_parts(F.col(url))
    verdict, rule = longest_rule(F.col("host"), F.col("path"), RULES if rules is None else rules)
    probability = _probability(F.concat(_grams(F.col("host"), "host"), _grams(F.col("path"), "path")), train(labelled))
    parts = pages.withColumns({"host": host, "path": path})
    model = F.when(F.col("block_probability") > BLOCK_FROM, "block").otherwise("allow")
    return (parts.withColumns({"rule": rule, "block_probability": probability})
            .withColumn("verdict", F.coalesce(verdict, model)))


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge the URL of every row of ``pages``: page_id, host, path, rule, verdict and block_probability."""
    pages = load(spark, tables_dir, "pages").select("page_id", "url")
    return judge(pages, labelled_urls(spark)).select(
        "page_id", "host", "path", "rule", "verdict", "block_probability")
