"""Emitting documents as JSON object text, as the store returns them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.identity import ID, KEY


def to_json_documents(docs: DataFrame) -> DataFrame:
    """``(categoryName, id, doc)``: every non-null column under its exact name.

    Null columns are left out; dates inside ``priceHistory`` are written as
    ``YYYY-MM-DD``.  System properties are included.
    """
    doc = F.to_json(F.struct(*[F.col(c) for c in docs.columns]), {"ignoreNullFields": "true"})
    return docs.select(KEY, ID, doc.alias("doc"))


def write_json_lines(docs: DataFrame, path: str) -> None:
    """Write one JSON object per line (text files) to a new location; an existing one is an error."""
    to_json_documents(docs).select(F.col("doc").alias("value")).write.text(path)


def read_json_lines(spark, path: str) -> DataFrame:
    """Read JSON-lines documents back as ``(categoryName, id, doc)`` text rows."""
    lines = spark.read.text(path)
    keys = F.from_json(F.col("value"), f"`{KEY}` string, `{ID}` string")
    return lines.select(keys[KEY].alias(KEY), keys[ID].alias(ID), F.col("value").alias("doc"))
