"""Number the rows of a table in sort order without bringing them into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import store


def ranked(df: DataFrame, *order: str | Column, label: str = "ranked") -> DataFrame:
    """``df`` with column ``rank``: 0, 1, 2, .. in the given order.

    Rows are range-partitioned and sorted; each partition then adds the sizes of
    those before it, one row per partition.
    """
    placed = store(df.orderBy(*order).withColumn("rank", F.monotonically_increasing_id()), label)
    part = F.shiftright("rank", 33)  # the upper bits of the id are the partition's number
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        placed.groupBy(part.alias("part")).count()
        .select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    )
    inside = F.col("rank").bitwiseAND((1 << 33) - 1)
    return (
        placed.withColumn("part", part).join(F.broadcast(starts), "part")
        .withColumn("rank", F.col("start") + inside).drop("part", "start")
    )
