"""Insert-only bulk load of typed documents into a container.

Statuses per input row, first match wins: ``invalid`` (no id), ``conflict``
(identity already stored), ``duplicate`` (another row of the batch holds the
identity and comes first in the given order, by default that of ``_etag``),
``inserted``.  An identity is the container's own partition key together with the
id; a missing key equals only a missing one.  With ``on_conflict="error"`` any row that is
not ``inserted`` aborts the load before anything is written; with ``"skip"``
those rows are skipped and counted.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.identity import ID, KEY
from tessera.operators.feed_load import STATUSES, stamp_system_properties, status_counts
from tessera.sources.container import LOAD, Container


class InsertConflict(ValueError):
    """A load in error mode met rows it may not insert."""


def classify_documents(
    docs: DataFrame, stored_identities: DataFrame, key: str = KEY, order: Sequence[str | Column] = ()
) -> DataFrame:
    """``docs`` with the ``status`` that an insert beside ``stored_identities`` gives them."""
    usable = F.coalesce(F.col(ID) != "", F.lit(False))
    stored = stored_identities.select(F.col(key).alias("_skey"), F.col(ID).alias("_sid")).distinct()
    good = docs.where(usable)
    hit = good.join(stored, good[key].eqNullSafe(stored["_skey"]) & (good[ID] == stored["_sid"]), "left")
    order = order or [F.col("_etag").asc_nulls_last()]
    first = F.row_number().over(Window.partitionBy(key, ID).orderBy(*order)) == 1
    status = F.when(F.col("_sid").isNotNull(), "conflict").when(~first, "duplicate").otherwise("inserted")
    judged = hit.withColumn("status", status).drop("_skey", "_sid")
    return judged.unionByName(docs.where(~usable).withColumn("status", F.lit("invalid")))


def load_report(container: Container, docs: DataFrame) -> DataFrame:
    """How many rows of ``docs`` an insert would load or skip, by status."""
    key = container.spec.partition_key
    return status_counts(classify_documents(docs, container.scan().select(key, ID), key))


def load_rows(container: Container, load_id: str) -> DataFrame:
    """The rows that a load read, each with its ``status``."""
    return container.spark.read.parquet(f"{container.path}/_loads/{load_id}/rows")


def insert_documents(
    container: Container,
    docs: DataFrame,
    on_conflict: str = "error",
    load_time: int | None = None,
    load_id: str | None = None,
    order: Sequence[str | Column] = (),
) -> DataFrame:
    """Insert new documents only; returns rows per status.

    A load that runs again under its ``load_id`` replaces what it had written.
    """
    if on_conflict not in ("error", "skip"):
        raise ValueError("on_conflict must be 'error' or 'skip'")
    load_id = load_id or uuid.uuid4().hex
    key = container.spec.partition_key
    stored = container.scan(with_storage_columns=True).where(F.col(LOAD) != F.lit(load_id)).select(key, ID)
    classify_documents(docs, stored, key, order).write.mode("overwrite").parquet(f"{container.path}/_loads/{load_id}/rows")
    rows = load_rows(container, load_id)
    report = status_counts(rows, STATUSES)
    if on_conflict == "error":
        refused = {r["status"]: r["n"] for r in report.collect() if r["status"] != "inserted" and r["n"]}
        if refused:
            raise InsertConflict(f"load refused, nothing written: {refused}")
    inserted = rows.where(F.col("status") == "inserted").drop("status")
    if load_time is not None:
        inserted = stamp_system_properties(inserted, load_time)
    container.write_load(inserted, load_id)
    return report
