"""The most expensive products of every category, kept up to date without sorting the category again.

A ranking has one row per category with its best products and some in reserve.
When a ranked product becomes cheaper or disappears, the next in reserve moves
up.  The reserve knows the price down to which it is complete: a product below
that line may have unseen ones above it and is left out.  Only when too few are
left is the category read again, so most changes touch nothing but the ranking.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.identity import ID, IDENTITY, KEY
from tessera.operators.catalog import price_order, products_of
from tessera.operators.topn import top_n_per_group
from tessera.session import store

RESERVE = 50
COLUMNS = (*IDENTITY, "docType", "name", "currentPrice", "inventory", "_ts", "_etag")

_PLACE = "struct<no_price:boolean,below:double,id:string>"


def _place() -> Column:
    """A product's place in the order, smaller for a better one."""
    return F.struct(F.col("currentPrice").isNull().alias("no_price"), (-F.col("currentPrice")).alias("below"), F.col(ID).alias("id"))


def _gathered(products: DataFrame, reserve: int) -> DataFrame:
    """``categoryName, entries, total``: the best products of each category in order, and how many there are."""
    best = top_n_per_group(products, [KEY], price_order(), reserve)
    entry = F.struct("rank", ID, "name", "currentPrice", "inventory", _place().alias("place"))
    entries = best.groupBy(KEY).agg(F.array_sort(F.collect_list(entry)).alias("entries"))
    return entries.join(products.groupBy(KEY).agg(F.count("*").alias("total")), KEY)


def fresh_ranking(catalog: DataFrame, reserve: int = RESERVE) -> DataFrame:
    """``categoryName, entries, complete_to``; the last is null where the entries are all products there are."""
    products = products_of(catalog).where(F.col(KEY).isNotNull())
    line = F.when(F.col("total") > reserve, F.element_at("entries", -1)["place"]).cast(_PLACE)
    return _gathered(products, reserve).select(KEY, "entries", line.alias("complete_to"))


def updated_ranking(
    ranking: DataFrame, changes: DataFrame, read_again: Callable[[DataFrame], DataFrame], n: int, reserve: int = RESERVE
) -> DataFrame:
    """``ranking`` after ``changes``, the new versions of changed documents, one per identity.

    ``read_again`` gives the current documents of the categories in its argument.
    """
    touched = changes.select(KEY).distinct()
    lines = touched.join(ranking.select(KEY, "complete_to"), KEY, "left")
    held = ranking.join(touched, KEY, "left_semi").select(KEY, F.explode("entries").alias("entry")).select(KEY, "entry.*")
    kept = held.join(changes.select(*IDENTITY), list(IDENTITY), "left_anti").select(*IDENTITY, "name", "currentPrice", "inventory")
    arrived = products_of(changes).join(lines, KEY).where(F.col("complete_to").isNull() | (_place().cast(_PLACE) <= F.col("complete_to")))
    after = lines.join(_gathered(kept.unionByName(arrived.select(*kept.columns)), reserve), KEY, "left")
    line = F.when(F.col("total") > reserve, F.element_at("entries", -1)["place"].cast(_PLACE)).otherwise(F.col("complete_to"))
    after = store(after.select(KEY, "entries", line.alias("complete_to"), F.coalesce("total", F.lit(0)).alias("total")), "changed_rankings")

    short = F.col("complete_to").isNotNull() & (F.col("total") < n)
    refilled = fresh_ranking(read_again(after.where(short).select(KEY)), reserve)
    settled = after.where(~short & (F.col("total") > 0)).drop("total")
    return ranking.join(touched, KEY, "left_anti").unionByName(settled).unionByName(refilled)


def leaders(ranking: DataFrame, n: int) -> DataFrame:
    """``categoryName, rank, id, name, currentPrice, inventory`` of the first ``n`` products of each category."""
    return ranking.select(KEY, F.posexplode(F.slice("entries", 1, n)).alias("at", "entry")).select(
        KEY, (F.col("at") + 1).alias("rank"), "entry.id", "entry.name", "entry.currentPrice", "entry.inventory"
    )
