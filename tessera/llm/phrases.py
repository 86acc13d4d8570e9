"""Phrases whose words occur together far more often than apart, mined by exact counts.

Every task counts the phrases of its texts in HAT-tries, one for each language.
Word ids lead to containers, which are plain hash tables of the words that
follow; one that grows too large bursts into a node of smaller ones.  When the
tries hold too much, whole subtrees, the largest first, are written out as sorted
runs.  Spark then partitions the runs of all tasks by the beginnings of their
phrases and merges each partition.

Counting takes three passes: over words, over pairs of frequent words, and over
longer phrases all of whose pairs are frequent, as no others can be frequent.  A
Bloom filter of bounded size tells the tasks what the pass before found; it never
rejects a frequent part, and what it lets through too much is counted and then
dropped.

A phrase is as good as its weakest cut: its count, set against how often the two
parts occur.  Phrases that mostly occur inside one longer phrase are left out.

Defined results for odd rows: a null text has no words; a null language is
``und``; repeated rows count each; a text of any length is counted whole; an
empty table gives no phrases.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.key_filter import KeyFilter, key_filter
from tessera.llm.shingles import mix
from tessera.session import store

MIN_COUNT = 30
LONGEST = 4
PHRASES = 2_000
SCORE_SCALE = 2_000_000
#: A phrase is dropped if a longer one that holds it has at least this many hundredths of its count.
ABSORBED_PERCENT = 80

#: Entries at which a container bursts and at which a task spills, and words it numbers before it starts anew.
BURST = 1 << 14
SPILL = 1 << 21
VOCABULARY = 1 << 19
#: Words counted in one go, and characters of text gathered for that.
STEP = 1 << 20
TOGETHER = 6 << 20

_BITS = 21  # of a word id; an id stays below ``VOCABULARY + STEP``
_LOW = (1 << _BITS) - 1
_BREAK = b"\xff"  # stands between pieces of text; UTF-8 never holds this byte
_SIMPLE = bytes.maketrans(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\n\x0b\x0c\r\t", b"abcdefghijklmnopqrstuvwxyz" + _BREAK * 10 + b" "
)


class Node(dict):
    """Next word id to its container or node."""


class PhraseTrie:
    """Counts of phrases; at most ``levels`` nodes stand between the first word and a container.

    A container maps the rest of a phrase to its count.  The rest is one number of
    three word ids, the next word highest, with zeros where the phrase has ended.
    """

    def __init__(self, levels: int) -> None:
        self.levels = levels
        self.root = Node()
        self.sizes: dict[int, int] = {}
        self.entries = 0

    def add(self, first: np.ndarray, rest: np.ndarray, counts: np.ndarray) -> None:
        """Add distinct phrases in order of their first word and rest."""
        for word, new in self._insert(self.root, first, rest, counts, 0):
            self.sizes[word] = self.sizes.get(word, 0) + new
            self.entries += new

    def _insert(self, parent: Node, first: np.ndarray, rest: np.ndarray, counts: np.ndarray, level: int) -> Iterator[tuple[int, int]]:
        """Add phrases below ``parent``; each next word with the number of its new entries."""
        keys, numbers = rest.tolist(), counts.tolist()
        for word, at in _runs_of(first):
            held = parent.get(word)
            if isinstance(held, Node):
                after, below = rest[at] >> 2 * _BITS, (rest[at] & ((1 << 2 * _BITS) - 1)) << _BITS
                yield word, sum(new for _, new in self._insert(held, after, below, counts[at], level + 1))
                continue
            found, before = dict(zip(keys[at], numbers[at])), 0
            if held:
                before = len(held)
                for key in held.keys() & found.keys():
                    found[key] += held[key]
                held.update(found)
                found = held
            parent[word] = _burst(found) if len(found) > BURST and level < self.levels else found
            yield word, len(found) - before

    def take(self, leave: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Take out whole subtrees, the largest first, until at most ``leave`` entries are left."""
        taken: dict[int, int] = {}
        rest: list[int] = []
        counts: list[int] = []
        for word in sorted(self.sizes, key=self.sizes.get, reverse=True):
            if self.entries <= leave:
                break
            taken[word] = self.sizes.pop(word)
            self.entries -= taken[word]
            _flatten(self.root.pop(word), rest, counts)
        first = np.repeat(np.array(list(taken), np.int64), list(taken.values()))
        return first, np.array(rest, np.int64), np.array(counts, np.int64)


def _burst(held: dict[int, int]) -> Node:
    """A container as a node of smaller ones, by the next word."""
    node = Node()
    for key, n in held.items():
        node.setdefault(key >> 2 * _BITS, {})[(key & ((1 << 2 * _BITS) - 1)) << _BITS] = n
    return node


def _flatten(held: dict, rest: list[int], counts: list[int]) -> None:
    if not isinstance(held, Node):
        rest += held
        counts += held.values()
        return
    for word, below in held.items():
        begin = len(rest)
        _flatten(below, rest, counts)
        rest[begin:] = [word << 2 * _BITS | key >> _BITS for key in rest[begin:]]


def _runs_of(ordered: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Each value of an ascending array with the slice it fills."""
    edges = np.flatnonzero(np.diff(ordered, prepend=-1))
    return zip(ordered[edges].tolist(), map(slice, edges.tolist(), [*edges[1:].tolist(), len(ordered)]))


class Vocabulary(dict):
    """Word to id, growing as words are looked up; id 0 is a break between pieces of text."""

    def __init__(self) -> None:
        super().__init__({_BREAK: 0})
        self.words: list[bytes | None] = [None]
        self.hashes = np.zeros(1, np.uint64)

    def __missing__(self, word: bytes) -> int:
        self[word] = found = len(self.words)
        self.words.append(word)
        return found

    def word_hashes(self) -> np.ndarray:
        new = [xxhash.xxh3_64_intdigest(w) for w in self.words[len(self.hashes) :]]
        self.hashes = np.concatenate((self.hashes, np.array(new, np.uint64)))
        return self.hashes


def _keys(lang: str, *words: np.ndarray) -> np.ndarray:
    """Filter keys of phrases, from the hashes of their first words, second words and so on."""
    key = np.uint64(xxhash.xxh3_64_intdigest(lang))
    for hashes in words:
        key = mix(key + hashes)
    return key


def _filter_of(phrases: DataFrame, length: int) -> Broadcast[KeyFilter]:
    """Filter of all ``phrases``, each of ``length`` words."""

    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, rows in batch.groupby("lang"):
                words = [[xxhash.xxh3_64_intdigest(w) for w in p.encode().split(b" ")] for p in rows["phrase"]]
                yield pd.DataFrame({"key": _keys(lang, *np.array(words, np.uint64).reshape(-1, length).T).view(np.int64)})

    return phrases.sparkSession.sparkContext.broadcast(key_filter(phrases.select("lang", "phrase").mapInPandas(keys, "key long")))


def _passing(keys: np.ndarray, known: Broadcast[KeyFilter]) -> np.ndarray:
    passed = np.zeros(len(keys), bool)
    passed[known.value.find(keys)] = True
    return passed


def _split(texts: list[str | None]) -> list[bytes]:
    joined = _BREAK.join((t or "").encode("utf-8", "replace") for t in texts)
    return joined.translate(_SIMPLE).replace(_BREAK, b" \xff ").split()


def _sorted_run(lang: str, trie: PhraseTrie, words: pa.Array, leave: int) -> Iterator[pa.RecordBatch]:
    """Subtrees of a trie as rows ``lang, phrase, n`` in order of their phrases."""
    first, rest, counts = trie.take(leave)
    if not len(first):
        return
    follow = (words.take(pa.array(ids)) for ids in (rest >> 2 * _BITS, rest >> _BITS & _LOW, rest & _LOW))
    phrase = pc.binary_join_element_wise(words.take(pa.array(first)), *follow, " ", null_handling="skip")
    run = pa.table({"lang": pa.repeat(lang, len(first)), "phrase": phrase, "n": counts})
    yield from run.take(pc.sort_indices(phrase)).to_batches(max_chunksize=1 << 16)


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[str | None]]]:
    """Texts of one language at a time, gathered over batches until they are worth counting together."""
    waiting: dict[str, list[str | None]] = {}
    sizes: dict[str, int] = {}
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
            waiting.setdefault(lang, []).append(text)
            sizes[lang] = sizes.get(lang, 0) + len(text or "")
            if sizes[lang] > TOGETHER:
                yield lang, waiting.pop(lang)
                sizes[lang] = 0
    yield from waiting.items()


Phrases = tuple[np.ndarray, np.ndarray]


def _counted(docs: DataFrame, levels: int, phrases: Callable[[str, Vocabulary, np.ndarray, int], Iterator[Phrases]]) -> DataFrame:
    """Runs ``lang, phrase, n`` of what ``phrases`` finds in a stretch of word ids.

    It gets the language, the vocabulary, the ids and how many of them may begin a
    phrase, and gives first words and rests.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, tries = Vocabulary(), {}

        def spill(leave: int) -> Iterator[pa.RecordBatch]:
            words = pa.array(vocabulary.words, pa.binary()).cast(pa.string())
            for lang, trie in tries.items():
                yield from _sorted_run(lang, trie, words, leave // len(tries))

        for lang, texts in _by_language(batches):
            trie = tries.setdefault(lang, PhraseTrie(levels))
            words = _split(texts)
            for at in range(0, len(words), STEP):
                part = words[at : at + STEP + LONGEST - 1]
                ids = np.fromiter(map(vocabulary.__getitem__, part), np.int64, len(part))
                found = list(phrases(lang, vocabulary, np.append(ids, [0] * (LONGEST - 1)), min(STEP, len(part))))
                trie.add(*_distinct(*(np.concatenate(side) for side in zip(*found))))
                if len(vocabulary.words) > VOCABULARY:
                    yield from spill(0)
                    vocabulary = Vocabulary()
                elif sum(t.entries for t in tries.values()) > SPILL:
                    yield from spill(SPILL // 2)
        yield from spill(0)

    return docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").mapInArrow(count, "lang string, phrase string, n long")


def _distinct(first: np.ndarray, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Phrases in order, once each, and how often they occur."""
    if not (rest & ((1 << 2 * _BITS) - 1)).any():  # words and pairs fit into one number
        both, counts = np.unique(first << _BITS | rest >> 2 * _BITS, return_counts=True)
        return both >> _BITS, (both & _LOW) << 2 * _BITS, counts
    order = np.lexsort((rest, first))
    first, rest = first[order], rest[order]
    new = np.flatnonzero((np.diff(first, prepend=-1) != 0) | (np.diff(rest, prepend=-1) != 0))
    return first[new], rest[new], np.diff(new, append=len(first))


def _merged(runs: DataFrame, label: str) -> DataFrame:
    """Merge stored runs by ranges of phrases, which split a frequent beginning as finely as its rows need."""
    merged = runs.repartitionByRange("lang", "phrase").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return store(merged.where(F.col("n") >= MIN_COUNT), label)


def _words(lang: str, vocabulary: Vocabulary, ids: np.ndarray, starts: int) -> Iterator[Phrases]:
    words = ids[:starts][ids[:starts] > 0]
    yield words, np.zeros(len(words), np.int64)


def frequent_phrases(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``lang, phrase, n`` of all phrases of one to four words that occur often, and ``lang, n`` of all words."""
    word_runs = store(_counted(docs, 0, _words), "word_runs")
    words = _merged(word_runs, "frequent_words")
    known_words = _filter_of(words, 1)

    def pairs(lang: str, vocabulary: Vocabulary, ids: np.ndarray, starts: int) -> Iterator[Phrases]:
        frequent = _passing(_keys(lang, vocabulary.word_hashes()), known_words)[ids] & (ids > 0)
        first = np.flatnonzero(frequent[:starts] & frequent[1 : starts + 1])
        yield ids[first], ids[first + 1] << 2 * _BITS

    two = _merged(store(_counted(docs, 0, pairs), "pair_runs"), "frequent_pairs")
    known_pairs = _filter_of(two, 2)

    def longer(lang: str, vocabulary: Vocabulary, ids: np.ndarray, starts: int) -> Iterator[Phrases]:
        hashes = vocabulary.word_hashes()[ids]
        frequent = _passing(_keys(lang, hashes[:-1], hashes[1:]), known_pairs) & (ids[:-1] > 0) & (ids[1:] > 0)
        three = np.flatnonzero(frequent[:starts] & frequent[1 : starts + 1])
        rest = ids[three + 1] << 2 * _BITS | ids[three + 2] << _BITS
        yield ids[three], rest
        four = frequent[three + 2]
        yield ids[three[four]], rest[four] | ids[three[four] + 3]

    long_runs = store(_counted(docs, LONGEST - 2, longer), "long_runs")
    frequent = words.unionByName(two).unionByName(_merged(long_runs, "frequent_long_phrases"))
    return frequent, word_runs.groupBy("lang").agg(F.sum("n").alias("n"))


def collocations(docs: DataFrame, phrases: int = PHRASES) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the best phrases of each language.

    ``a`` counts the phrase, ``l`` and ``r`` the two parts of its weakest cut, and
    ``n`` all words of the language.
    """
    known, totals = frequent_phrases(docs)
    words = F.split("phrase", " ")
    part = lambda begin, length: F.array_join(F.slice("words", begin, length), " ")
    candidates = known.where(F.col("phrase").contains(" ")).select("lang", "phrase", F.col("n").alias("a"), words.alias("words"))

    # Every part of a frequent phrase is frequent, so the joins find all counts.
    count_of = lambda name: known.select("lang", F.col("phrase").alias(f"{name}_part"), F.col("n").alias(name))
    cuts = candidates.select("*", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("l_part"),
        part(F.col("k") + 1, F.size("words") - F.col("k")).alias("r_part"),
    )
    score = F.expr(f"cast(a as decimal(20, 0)) * {SCORE_SCALE} div (l + r)")  # the product may pass 64 bits
    scored = cuts.join(count_of("l"), ["lang", "l_part"]).join(count_of("r"), ["lang", "r_part"]).withColumn("score", score)
    weakest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    size = F.col("size")
    inner = candidates.where(F.size("words") > 2).select("lang", "a", "words", F.explode(F.sequence(F.lit(2), F.size("words") - 1)).alias("size"))
    inner = inner.select("lang", "a", "words", "size", F.explode(F.sequence(F.lit(1), F.size("words") - size + 1)).alias("begin"))
    longer = inner.groupBy("lang", part(F.col("begin"), size).alias("phrase")).agg(F.max("a").alias("longer"))
    kept = weakest.join(longer, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < ABSORBED_PERCENT * F.col("a"))
    )
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    top = kept.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= phrases)
    return top.join(totals, "lang").select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
    )
