"""Price-history analytics over product documents.

``priceHistory`` is an array of ``{date, price}`` structs inside each product
document.  Everything starts from one flattening step (``posexplode``), which
runs inside the scan stage; the aggregates then group by product or by
``(category, month)`` with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.identity import ID, KEY
from tessera.operators.catalog import products_of


def price_history_rows(catalog: DataFrame) -> DataFrame:
    """One row per recorded price: ``pos`` is its 1-based position in the array."""
    flat = products_of(catalog).select(KEY, ID, F.posexplode("priceHistory").alias("_pos", "_entry"))
    return flat.select(
        KEY,
        ID,
        (F.col("_pos") + 1).cast("int").alias("pos"),
        F.col("_entry.date").alias("date"),
        F.col("_entry.price").alias("price"),
    )


def price_history_extremes(catalog: DataFrame) -> DataFrame:
    """Per product: entries, priced entries, price range and date span."""
    return price_history_rows(catalog).groupBy(KEY, ID).agg(
        F.count(F.lit(1)).alias("entries"),
        F.count("price").alias("priced"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def price_change_vs_history(catalog: DataFrame) -> DataFrame:
    """Current price against the latest recorded price (greatest price on the last date)."""
    products = products_of(catalog)
    flat = products.select(KEY, ID, "currentPrice", F.explode("priceHistory").alias("_e")).where(
        F.col("_e.date").isNotNull() & F.col("_e.price").isNotNull()
    )
    latest = flat.groupBy(KEY, ID).agg(
        F.max(F.struct(F.col("_e.date").alias("d"), F.col("_e.price").alias("p"))).alias("_last"),
        F.any_value("currentPrice").alias("currentPrice"),
    )
    last_price = F.col("_last.p")
    change = F.when(
        F.col("currentPrice").isNotNull() & (last_price != 0),
        (F.col("currentPrice") - last_price) / last_price * 100,
    )
    return latest.select(
        KEY,
        ID,
        F.col("_last.d").alias("last_date"),
        last_price.alias("last_price"),
        "currentPrice",
        change.alias("change_pct"),
    )


def category_price_trend(catalog: DataFrame) -> DataFrame:
    """Monthly average and maximum historical price per category."""
    rows = price_history_rows(catalog).where(F.col("date").isNotNull() & F.col("price").isNotNull())
    return rows.groupBy(KEY, F.trunc("date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_distinct(ID).alias("products"),
        F.avg("price").alias("avg_price"),
        F.max("price").alias("max_price"),
    )
