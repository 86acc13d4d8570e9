"""Last-writer-wins resolution: keep the newest version of each document.

Planned as ``row_number() == 1`` over a window partitioned by the identity.
Spark inserts a partial ``WindowGroupLimit`` before the shuffle, so each task
already drops losing versions it holds; the identity includes the document id,
so a hot partition key still spreads over all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.identity import IDENTITY, lww_order


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys`` value: the first under ``order``; other columns unchanged."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def rank_versions(df: DataFrame, keys: Sequence[str], order: Sequence[Column], name: str = "version_rank") -> DataFrame:
    """Number the rows of each key 1, 2, ... in ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w))


def resolve_last_writer_wins(df: DataFrame, ts: str = "_ts", etag: str = "_etag") -> DataFrame:
    """Current state of a document table: the greatest ``(_ts, _etag)`` per identity."""
    return latest_per_key(df, IDENTITY, lww_order(ts, etag))
