"""The winning version of every document of a stream, kept as state by identity.

A stream brings versions of documents late, repeated and out of order.  The state
holds only what decides between versions, so a batch costs work in proportion to
its own rows and never reads what earlier batches wrote.  Spark checkpoints the
state together with the stream's progress; a batch that runs again starts from
the state it started from before.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from tessera.functions.identity import ID, KEY

_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _group() -> F.Column:
    """The category as grouping key, with null apart from every text."""
    return F.coalesce(F.concat(F.lit("k"), F.col(KEY)), F.lit("n"))


class _Winners(StatefulProcessor):
    """State: the greatest version seen so far, as text that sorts like versions do."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.version = handle.getValueState("version", "version string")

    def handleInitialState(self, key: tuple, initial: pd.DataFrame, timers: object) -> None:
        self.version.update((initial["version"].max(),))

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timers: object) -> Iterator[pd.DataFrame]:
        best = None
        for part in rows:
            top = part.sort_values("version").tail(1)
            if best is None or top["version"].iloc[0] > best["version"].iloc[0]:
                best = top
        known = self.version.get()
        if known is None or best["version"].iloc[0] > known[0]:
            self.version.update((best["version"].iloc[0],))
            yield best.drop(columns=["category_key", "id_key", "version"])

    def close(self) -> None:
        pass


def _ordered(name: str) -> F.Column:
    """A number that may be null or negative as text of fixed width in the same order, null first."""
    shifted = F.col(name).cast("decimal(20, 0)") + F.lit(str(2**63)).cast("decimal(20, 0)")
    return F.coalesce(F.concat(F.lit("1"), F.lpad(shifted.cast("string"), 20, "0")), F.lit("0"))


def version_text() -> F.Column:
    """``(_ts, _etag)`` as one text in last-writer-wins order."""
    # Hexadecimal digits sort as the tag's bytes do, and the space after them before all digits.
    tag = F.coalesce(F.concat(F.lit("1"), F.hex(F.encode("_etag", "UTF-8"))), F.lit("0"))
    return F.concat(_ordered("_ts"), tag, F.lit(" "))


def use_keyed_state(spark: SparkSession) -> None:
    """State by key needs Spark's RocksDB store; a session that has chosen a store keeps it."""
    if spark.conf.get(_STORE_SETTING).endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(_STORE_SETTING, _ROCKSDB)


def winning_changes(docs: DataFrame, tie: F.Column | None = None, initial: DataFrame | None = None) -> DataFrame:
    """The versions of a stream of documents that beat all earlier ones, at most one per identity and batch.

    ``tie`` is a text that decides between versions with equal ``_ts`` and ``_etag``,
    the greater winning; otherwise the one seen first stays.  ``initial`` holds the
    versions known before the stream begins, one per identity, which win all ties.
    """
    use_keyed_state(docs.sparkSession)
    version = version_text() if tie is None else F.concat(version_text(), tie)
    known = None
    if initial is not None:
        # No text follows the last character, so a known version is the greatest of its ties.
        last = F.concat(version_text(), F.lit("\U0010ffff")).alias("version")
        known = initial.select(_group().alias("category_key"), F.col(ID).alias("id_key"), last).groupBy("category_key", "id_key")
    # Rows reach the state by column name, and names that begin with an underscore would be lost there.
    fields = [T.StructField(f"c{i}", f.dataType) for i, f in enumerate(docs.schema)]
    tagged = docs.select(
        _group().alias("category_key"), F.col(ID).alias("id_key"), version.alias("version"),
        *(F.col(c).alias(f.name) for c, f in zip(docs.columns, fields)),
    )
    return tagged.groupBy("category_key", "id_key").transformWithStateInPandas(
        _Winners(), T.StructType(fields), "Update", "None", initialState=known
    ).toDF(*docs.columns)
