"""Exact deduplication that keeps copied texts out of the shuffle.

Texts are equal when they are identical after lower-casing A-Z.  A Misra-Gries
style frequent-items sketch names the digests that many rows share; one exact
pass counts them and finds their winners, a table of at most ``heavy`` rows
that every task receives, so rows of those groups are settled where they are
read.  All other digests are grouped by an ordinary shuffle, in which no group
can be large: a digest held by more than a ``1/tracked`` part of all rows is
always among the frequent ones.

Defined results for odd rows: a null text counts as the empty text; rows that
repeat a ``doc_id`` and its text are copies like any others, so one row stays;
a row without ``doc_id`` stays only when its whole group has none; an empty
table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import store

HEAVY_DIGESTS = 1_000
TRACKED_DIGESTS = 10_000

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def text_digest(text: Column) -> Column:
    """SHA-256 of a text's UTF-8 bytes after lower-casing A-Z only, as lowercase hex."""
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.sha2(F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _UPPER, _UPPER.lower())), 256)


def frequent_digests(digests: DataFrame, heavy: int = HEAVY_DIGESTS, tracked: int = TRACKED_DIGESTS) -> DataFrame:
    """At most ``heavy`` distinct values of column ``digest``, those that most rows share."""
    top = F.expr(f"approx_top_k(digest, {heavy}, {tracked})")
    return digests.agg(top.alias("top")).select(F.explode("top.item").alias("digest"))


def find_copies(docs: DataFrame, heavy: int = HEAVY_DIGESTS) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, keep_id, group_size, kept, text_sha256``.

    ``keep_id`` is the largest ``doc_id`` of the group of equal texts.
    """
    rows = store(
        docs.select(
            "doc_id", F.monotonically_increasing_id().alias("row"), text_digest(F.col("text")).alias("digest")
        ),
        "text_digests",
    )
    winner, size = F.max(F.struct("doc_id", "row")), F.count("*")
    frequent = F.broadcast(frequent_digests(rows, heavy))  # at most ``heavy`` rows, as is the next
    winners = store(
        rows.join(frequent, "digest", "left_semi").groupBy("digest").agg(winner.alias("winner"), size.alias("size")),
        "frequent_texts",
    )
    seen = rows.join(F.broadcast(winners), "digest", "left")
    group = Window.partitionBy("digest")
    rare = seen.where(F.col("size").isNull()).withColumns({"winner": winner.over(group), "size": size.over(group)})
    return (
        seen.where(F.col("size").isNotNull())
        .unionByName(rare)
        .select(
            "doc_id",
            F.col("winner.doc_id").alias("keep_id"),
            F.col("size").alias("group_size"),
            (F.col("row") == F.col("winner.row")).alias("kept"),
            F.col("digest").alias("text_sha256"),
        )
    )


def drop_copies(docs: DataFrame, heavy: int = HEAVY_DIGESTS) -> DataFrame:
    """``docs`` with one row of each group of equal texts: the one with the largest ``doc_id``.

    Copies of frequent texts are removed as they are read; only what is left is
    shuffled, once.
    """
    columns = docs.columns
    # The wrapping struct keeps the row's own columns apart from the helper ones.
    rows = docs.select(
        F.struct(*(docs[c] for c in columns)).alias("doc"), text_digest(docs["text"]).alias("digest")
    )
    ids = store(rows.select("digest", F.col("doc.doc_id").alias("doc_id")), "text_digests")
    frequent = F.broadcast(frequent_digests(ids, heavy))  # at most ``heavy`` rows, as is the next
    winners = F.broadcast(
        store(
            ids.join(frequent, "digest", "left_semi")
            .groupBy("digest")
            .agg(F.struct(F.max("doc_id").alias("doc_id")).alias("winner")),
            "frequent_texts",
        )
    )
    left = rows.join(winners, "digest", "left").where(
        F.col("winner").isNull() | F.col("doc.doc_id").eqNullSafe(F.col("winner.doc_id"))
    )
    best_first = Window.partitionBy("digest").orderBy(F.col("doc.doc_id").desc_nulls_last())
    return left.withColumn("place", F.row_number().over(best_first)).where("place = 1").select("doc.*")
