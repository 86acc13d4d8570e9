"""Answering logged ``search_products`` calls against the catalog of their own time.

Each version of a document is in force from its write until the next newer one.
That stretch of time is cut into spans whose lengths are powers of two seconds,
at most two of each length.  A request's instant lies in just one span of each
length, and a version in force during one of those spans is in force at the
instant.  So the best products of every span are ranked once, and a request
merges the heads of its few spans: requests never meet all versions of their
category, and a ranking takes only as many rows as the deepest request wants.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.identity import IDENTITY, KEY
from tessera.operators.catalog import price_order, products_of
from tessera.operators.requests import SEARCH_PRODUCTS, distinct_requests, with_limit
from tessera.operators.topn import top_n_per_group
from tessera.operators.writes import dated_versions

SPAN = "_span"
ANSWER_FIELDS = ["id", "name", "currentPrice", "inventory", "_etag", "_ts", "source"]


def _span(length: int, number: Column) -> Column:
    """The ``number``-th span of ``2 ** length`` seconds."""
    return F.struct(F.lit(length).alias("length"), number.cast("bigint").alias("number"))


def spans_of_interval(start: Column, end: Column, longest: int) -> Column:
    """Disjoint spans that together make up ``[start, end)``, both within ``0 .. 2 ** longest``."""
    found = []
    for length in range(longest + 1):
        first = F.shiftright(start + F.lit(2**length - 1), length)
        after = F.shiftright(end, length)
        fits = first < after
        found.append(F.when(fits & (first % 2 == 1), _span(length, first)))
        found.append(F.when(fits & (after % 2 == 1), _span(length, after - 1)))
    return F.array_compact(F.array(*found))


def spans_of_instant(instant: Column, longest: int) -> Column:
    """The span of each length that holds ``instant``."""
    return F.array(*[_span(length, F.shiftright(instant, length)) for length in range(longest + 1)])


def products_in_force(catalog_docs: DataFrame, writes: DataFrame) -> DataFrame:
    """Product versions with ``_until``, the second from which a newer version replaces them (null: never).

    Versions of every type count as newer ones: a product rewritten as something
    else is gone from then on.
    """
    versions = dated_versions(catalog_docs, writes)
    newest_first = Window.partitionBy(*IDENTITY).orderBy(F.col("_ts").desc())
    timed = versions.withColumn("_until", F.lag("_ts").over(newest_first))
    return products_of(timed).where(F.col(KEY).isNotNull())


def replay_search_requests(requests: DataFrame, catalog_docs: DataFrame, writes: DataFrame) -> DataFrame:
    """The rows each ``search_products`` request should have got when it was made.

    Requests without a category or with a limit of 0 or less get none.
    """
    wanted = with_limit(distinct_requests(requests, SEARCH_PRODUCTS)).where(
        F.col(KEY).isNotNull() & (F.col("_limit") > 0) & F.col("requestedAt").isNotNull()
    )
    wanted = wanted.select("request_id", KEY, "_limit", F.unix_seconds("requestedAt").alias("_at"))
    first, last, deepest = wanted.agg(F.min("_at"), F.max("_at"), F.max("_limit")).first()
    first, last, deepest = first or 0, last or 0, min(deepest or 0, 2**31 - 1)
    longest = (last - first).bit_length()

    start = F.greatest(F.col("_ts"), F.lit(first)) - first
    end = F.least(F.coalesce("_until", F.lit(last + 1)), F.lit(last + 1)) - first
    in_force = products_in_force(catalog_docs, writes).withColumns({"_start": start, "_end": end}).where("_start < _end")
    spans = spans_of_interval(F.col("_start"), F.col("_end"), longest)
    best = top_n_per_group(
        in_force.select(KEY, *ANSWER_FIELDS, F.explode(spans).alias(SPAN)), [KEY, SPAN], price_order(), deepest, "_place"
    )

    asked = wanted.withColumn(SPAN, F.explode(spans_of_instant(F.col("_at") - first, longest)))
    # A request has a row for each length, many times what Spark expects of the log, so it must not be broadcast.
    met = asked.hint("merge").join(best, [KEY, SPAN]).where(F.col("_place") <= F.col("_limit"))
    by_request = Window.partitionBy("request_id").orderBy(*price_order())
    ranked = met.withColumn("rank", F.row_number().over(by_request)).where(F.col("rank") <= F.col("_limit"))
    return ranked.select("request_id", "rank", KEY, *ANSWER_FIELDS)
