"""Bloom filters of bounded size that spare rows a shuffle.

A join with a long list of ids would shuffle every document.  Most documents are
not on the list, which a Bloom filter of the list tells where they are read; only
those that may be on it are shuffled for the exact answer.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BITS = 1 << 29
#: Both probes of a key fall into one block, so a block is built from its own keys alone.
BLOCK_BITS = 1 << 16


class KeyFilter:
    """Bloom filter of 64-bit keys with two probes."""

    def __init__(self, bits: int) -> None:
        self.bits = bits
        self.table = np.zeros(bits // 8, dtype=np.uint8)

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first = keys & np.uint64(self.bits - 1)
        inside = np.uint64(BLOCK_BITS - 1)
        return first.astype(np.int64), (first & ~inside | (keys >> np.uint64(32)) & inside).astype(np.int64)

    def add(self, keys: np.ndarray) -> None:
        for place in self._places(keys):
            np.bitwise_or.at(self.table, place >> 3, (1 << (place & 7)).astype(np.uint8))

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Positions of the keys that may have been added."""
        first, second = self._places(keys)
        hit = np.flatnonzero(self.table[first >> 3] >> (first & 7).astype(np.uint8) & 1)
        second = second[hit]
        return hit[(self.table[second >> 3] >> (second & 7).astype(np.uint8) & 1).astype(bool)]


def key_filter(keys: DataFrame, bits_per_key: int = 16) -> KeyFilter:
    """Filter of the only column of ``keys``, 64-bit integers, built by blocks in tasks of their own."""
    keys = keys.toDF("key")
    bits = min(MAX_BITS, 1 << max(BLOCK_BITS.bit_length() - 1, (bits_per_key * keys.count()).bit_length()))

    def build(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        own = KeyFilter(BLOCK_BITS)
        own.add(rows["key"].to_numpy(np.int64).view(np.uint64))
        return pd.DataFrame({"block": [key[0]], "bytes": [own.table.tobytes()]})

    block = (F.col("key").bitwiseAND(bits - 1) / BLOCK_BITS).cast("int")
    blocks = keys.distinct().groupBy(block.alias("block")).applyInPandas(build, "block int, bytes binary")
    found = KeyFilter(bits)
    for row in blocks.collect():  # at most ``MAX_BITS / BLOCK_BITS`` rows, one block each
        found.table[row.block * BLOCK_BITS // 8 :][: BLOCK_BITS // 8] = np.frombuffer(row.bytes, np.uint8)
    return found


def _may_be_listed(docs: DataFrame, ids: DataFrame) -> Column:
    shared = docs.sparkSession.sparkContext.broadcast(key_filter(ids.select(F.xxhash64("doc_id"))))

    @F.pandas_udf("boolean")
    def maybe(keys: pd.Series) -> pd.Series:
        found = np.zeros(len(keys), dtype=bool)
        found[shared.value.find(keys.to_numpy(np.int64).view(np.uint64))] = True
        return pd.Series(found)

    return maybe(F.xxhash64(docs["doc_id"]))


def listed(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is in ``ids``."""
    return docs.where(_may_be_listed(docs, ids)).join(ids, "doc_id", "left_semi").select(*docs.columns)


def not_listed(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is null or not in ``ids``."""
    maybe = _may_be_listed(docs, ids)
    left = docs.where(maybe).join(ids, "doc_id", "left_anti").select(*docs.columns)
    return docs.where(~maybe).unionByName(left)
