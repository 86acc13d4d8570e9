"""Find short benchmark items inside long documents by size-partitioned MinHash.

A document's signature says little about a passage that is a hundredth of it, so
both sides are brought to like sizes.  Items are partitioned by their number of
word shingles, each partition reaching up to twice the size of the one before.
For every partition a document is read in windows half as long again as its
largest item, overlapping so that each run of that length lies inside one window;
an item found there shares at least a quarter of the united shingles.  Any equal
MinHash value makes the window's document and the item candidates, and the exact
share of the item's shingles found anywhere in the document decides, so an item
counts in full when other text is put between its parts.

A Bloom filter of the items' MinHash values, of bounded size, keeps all other
documents from leaving the task that read them, and one of the items' shingles
does so for the rest of a candidate; both only ever let through too much.

MinHash is too coarse for items of one or two shingles, so these are matched by
their shingles themselves, and items of fewer than five words by all their words in
a row.

Defined results for odd rows: null and empty texts hold nothing and are no items;
repeated rows give one result per ``doc_id`` and item; a row without ``doc_id`` is searched, but never removed;
an empty table on either side gives no finds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.key_filter import KeyFilter, key_filter, not_listed
from tessera.llm.shingles import SHINGLE_WORDS, Words, hash_words, in_chunks, mix, word_runs, word_shingles
from tessera.session import store

CONTAINMENT = 0.8
HASHES = 48
SMALLEST_BLOCK = 8
#: Items of so few shingles are matched by each of them.
FEW_SHINGLES = 2
#: So few windows pass the filter by chance that they do not count.
FILTER_BITS_PER_KEY = 1_000

_SEEDS = mix(np.arange(1, HASHES + 1, dtype=np.uint64) << np.uint64(20))


def _signature(shingles: np.ndarray, k: int) -> np.ndarray:
    """Values whose minimum is the ``k``-th MinHash."""
    return (shingles ^ _SEEDS[k]) * (_SEEDS[k] | np.uint64(1))


def _keys(values: np.ndarray, k: int, block: int) -> np.ndarray:
    """Join keys: the MinHash value together with its number and the size partition."""
    return mix(values + np.uint64(k * 1_000_003 + block))


def _size_block(n: np.ndarray) -> np.ndarray:
    """Block length of the size partition of items with ``n`` shingles: at least half of ``n``."""
    return np.maximum(SMALLEST_BLOCK, 1 << np.ceil(np.log2(np.maximum(n, 2) / 2)).astype(np.int64))


def item_signatures(items: DataFrame) -> DataFrame:
    """``item_id, block, words, shingles, keys`` of every item with a word.

    ``block`` is 0 for items that are matched by their shingles, and ``words`` is the
    number of words of those that have fewer than a shingle.
    """

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first, chunk in in_chunks(batch["text"].tolist()):
                words = hash_words(chunk)
                found = word_shingles(words)
                for i in np.flatnonzero(np.diff(found.first)):
                    own = np.unique(found.hashes[found.first[i] : found.first[i + 1]])
                    if len(own) <= FEW_SHINGLES:
                        block, keys = 0, _keys(own, HASHES, 0)
                    else:
                        block = int(_size_block(np.array([found.first[i + 1] - found.first[i]]))[0])
                        keys = np.array([_keys(_signature(own, k).min(keepdims=True), k, block)[0] for k in range(HASHES)])
                    n = int(words.first[i + 1] - words.first[i])
                    yield pd.DataFrame(
                        {"item_id": [batch["item_id"].iloc[first + i]], "block": [block], "words": [n if n < SHINGLE_WORDS else 0],
                         "shingles": [own.view(np.int64)], "keys": [keys.view(np.int64)]}
                    )

    kind = items.schema["item_id"].dataType.simpleString()
    return items.select("item_id", "text").mapInPandas(
        sign, f"item_id {kind}, block int, words int, shingles array<long>, keys array<long>"
    )


def _windows(found: Words, blocks: list[int], keys: KeyFilter) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``text, key`` of the windows with a key that passes the filter."""
    count = np.diff(found.first)
    levels = []  # for each block length: blocks per text, and where each begins in the level below
    size, below, pieces = 1, found.first, count
    while size < blocks[-1]:
        step = SMALLEST_BLOCK if size == 1 else 2
        size *= step
        number = -(-pieces // step)
        first = np.concatenate(([0], np.cumsum(number)))
        text = np.repeat(np.arange(len(count)), number)
        inside = np.arange(first[-1]) - first[text]
        last = first[text + 1] - 1
        levels.append((size, below[text] + inside * step, text, last))
        below, pieces = first, number
    if not len(found.hashes):
        return
    for k in range(HASHES):
        lowest = _signature(found.hashes, k)
        for size, starts, text, last in levels:
            lowest = np.minimum.reduceat(lowest, starts)
            if size in blocks:
                at = np.arange(len(lowest))
                window = np.minimum(lowest, lowest[np.minimum(at + 1, last)])
                window = np.minimum(window, lowest[np.minimum(at + 2, last)])
                key = _keys(window, k, size)
                passed = keys.find(key)
                yield text[passed], key[passed]


def _single(found: Words, keys: KeyFilter) -> tuple[np.ndarray, np.ndarray]:
    """``text, key`` of the shingles that pass the filter by themselves."""
    key = _keys(found.hashes, HASHES, 0)
    passed = keys.find(key)
    return np.searchsorted(found.first, passed, side="right") - 1, key[passed]


def find_items(docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """``doc_id, item_id, containment`` of every item that a document holds to at least that share."""
    signatures = store(item_signatures(items), "item_signatures")
    kinds = signatures.select("block", "words").distinct().collect()  # 0 or powers of two, and 0 to 4
    blocks = sorted({r.block for r in kinds} - {0})
    lengths = sorted({r.words for r in kinds} - {0})
    shared = docs.sparkSession.sparkContext.broadcast(
        key_filter(signatures.select(F.explode("keys")), FILTER_BITS_PER_KEY)
    )
    of_items = docs.sparkSession.sparkContext.broadcast(key_filter(signatures.select(F.explode("shingles"))))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first, chunk in in_chunks(batch["text"].tolist() if kinds else []):
                words = hash_words(chunk)
                found = word_shingles(words, short=False)
                runs = [found, *(word_runs(words, n) for n in lengths)]
                near: dict[int, set[np.uint64]] = {}
                windows = _windows(found, blocks, shared.value) if blocks else ()
                for texts, keys in (*windows, *(_single(run, shared.value) for run in runs)):
                    for text, key in zip(texts.tolist(), keys):
                        near.setdefault(text, set()).add(key)
                for text, keys in near.items():
                    own = np.concatenate([run.hashes[run.first[text] : run.first[text + 1]] for run in runs])
                    held = np.unique(own[of_items.value.find(own)])
                    yield pd.DataFrame(
                        {"doc_id": [batch["doc_id"].iloc[first + text]],
                         "keys": [np.array(list(keys)).view(np.int64)], "held": [held.view(np.int64)]}
                    )

    near = docs.select("doc_id", "text").mapInPandas(search, f"doc_id {kind}, keys array<long>, held array<long>")
    candidates = near.select("doc_id", "held", F.explode("keys").alias("key")).join(
        signatures.select("item_id", "shingles", F.explode("keys").alias("key")), "key"
    )
    share = F.size(F.array_intersect("shingles", "held")) / F.size("shingles")
    return (
        candidates.select("doc_id", "item_id", share.alias("containment"))
        .where(F.col("containment") >= containment)
        .groupBy("doc_id", "item_id").agg(F.max("containment").alias("containment"))
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    found = store(find_items(docs, items, containment).select("doc_id").distinct(), "contaminated")
    return not_listed(docs, found)
