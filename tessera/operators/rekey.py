"""Choosing documents for a container in which they get another partition key or key value."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.identity import ID, IDENTITY, KEY, lww_order
from tessera.operators.catalog import normalize_key

PRODUCT_IDENTITY = ("productId", ID)


def ranked_by_product(catalog: DataFrame) -> DataFrame:
    """The current catalog with ``place``: 1 for the document that keeps its ``(productId, id)``.

    Documents of several categories can meet there; the last writer wins, then
    the smallest category.
    """
    order = [*lww_order(), F.col(KEY).asc_nulls_first()]
    return catalog.withColumn("place", F.row_number().over(Window.partitionBy(*PRODUCT_IDENTITY).orderBy(*order)))


def misfiled_keys(catalog: DataFrame) -> DataFrame:
    """Category values that have a more common variant in case or outer white space, with that ``main_value``.

    Documents are counted per value first, so one set of variants is a handful of rows.
    """
    counts = catalog.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(F.count(F.lit(1)).alias("_docs"))
    most_first = Window.partitionBy(normalize_key(F.col(KEY))).orderBy(F.col("_docs").desc(), F.col(KEY))
    return counts.select(KEY, F.first(KEY).over(most_first).alias("main_value")).where(F.col(KEY) != F.col("main_value"))


def ranked_by_main_key(catalog: DataFrame, misfiled: DataFrame) -> DataFrame:
    """The catalog under the main category values, each document with ``old_category``.

    ``place`` is 1 for the document that keeps its new identity (the last writer,
    then the smallest old category) and ``merged`` counts those that met in it.
    """
    main = F.coalesce("main_value", KEY)
    moved = catalog.join(misfiled, KEY, "left").withColumns({"old_category": F.col(KEY), KEY: main}).drop("main_value")
    met = Window.partitionBy(*IDENTITY)
    order = [*lww_order(), F.col("old_category").asc_nulls_first()]
    return moved.withColumns({"place": F.row_number().over(met.orderBy(*order)), "merged": F.count(F.lit(1)).over(met)})
