"""Near-duplicate documents by consistent weighted sampling of TF-IDF shingles.

A document is the multiset of its five-word shingles, each weighted by its count
times an inverse document frequency taken over all documents.  Improved
consistent weighted sampling (Ioffe, 2010) draws samples that two documents share
with a chance equal to their weighted Jaccard similarity.  Samples are banded;
documents with an equal band are candidates, and the exact weighted Jaccard
similarity of their whole texts decides.

Texts with the same shingles are one node from the start, so copies cost nothing
beyond their own sample.  All members of a band's bucket are candidates of each
other.  They are first compared with one of them, a different one for each band,
which already joins most families.  Buckets whose members are then still in
several classes are compared member by member, in blocks inside the tasks, and
only links that join two classes leave a task.  Pairs of one class need no
comparison, as a link between them would change nothing.

The inverse document frequency ``x = log(N / n) / log(N)`` of a shingle in ``n`` of
``N`` documents gives the weight ``1 + 1.1 x / (x + 0.1)``.  It runs from 1 for a shingle
in all documents to 2 for one in a single document and levels off towards rare ones, so
that a large family of near copies, whose shingles are frequent because of it, is
still recognised.  Every shingle is counted in all documents.  The few frequent
ones are known to every task.  All others are counted in a shuffle: groups of texts
send each of their shingles once and get its count back in the same order.

Defined results for odd rows: a text without a word is in a class of its own, as
is a row without ``doc_id``; texts of one to four words are one shingle; rows
that share a ``doc_id`` count as one document; an empty table gives no classes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.key_filter import listed, not_listed
from tessera.llm.shingles import hash_words, in_chunks, mix, word_shingles
from tessera.operators.components import components
from tessera.session import store

SIMILARITY = 0.8
BANDS = 12
BAND_ROWS = 4
#: Shingles in a larger share of the documents are listed for every task.
FREQUENT = 0.01

#: Members of a bucket that are compared in one go are at most about twice as many.
BLOCK = 500

_TEXTS_IN_CHUNK = 1 << 12
#: Texts, or shingles if these are reached first, that are counted in one go.
_COUNTED_TEXTS = 1 << 11
_COUNTED_SHINGLES = 1 << 22
#: Characters of the texts that are weighed together.
_GROUP_CHARS = 1 << 23
#: The smaller, the sooner weights level off towards rare shingles.
_LEVELLING = 0.1
_SHINGLE_BITS = 52
_SEEDS = mix(np.arange(1, BANDS * BAND_ROWS + 1, dtype=np.uint64) << np.uint64(24))


@dataclass
class Bags:
    """Distinct shingles of a run of texts: text ``i`` owns positions ``first[i]`` to ``first[i + 1]``."""

    shingles: np.ndarray  # 52 bits, ascending within a text
    counts: np.ndarray
    first: np.ndarray


def shingle_bags(texts: list[str | None]) -> Bags:
    """At most ``_TEXTS_IN_CHUNK`` texts, so that a text's number fits above its shingles."""
    found = word_shingles(hash_words(texts))
    text = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(found.first))
    keys = np.sort(text << np.uint64(52) | found.hashes >> np.uint64(12))
    new = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    counts = np.diff(new, append=len(keys))
    keys = keys[new]
    first = np.append(np.searchsorted(keys, np.arange(len(texts), dtype=np.uint64) << np.uint64(52)), len(keys))
    return Bags(keys & np.uint64((1 << 52) - 1), counts, first)


def _bag_chunks(texts: list[str | None]) -> Iterator[tuple[int, Bags]]:
    for first, chunk in in_chunks(texts):
        for i in range(0, len(chunk), _TEXTS_IN_CHUNK):
            yield first + i, shingle_bags(chunk[i : i + _TEXTS_IN_CHUNK])


def _gamma2_quantiles(n: int) -> np.ndarray:
    """Evenly spaced quantiles of the Gamma(2, 1) distribution, by bisection."""
    chance = (np.arange(n) + 0.5) / n
    low, high = np.zeros(n), np.full(n, 50.0)
    for _ in range(60):
        middle = (low + high) / 2
        below = 1 - (1 + middle) * np.exp(-middle) < chance
        low, high = np.where(below, middle, low), np.where(below, high, middle)
    return low


_DRAWS = 1 << 12
_GAMMA = _gamma2_quantiles(_DRAWS).astype(np.float32)
_LOG_GAMMA = np.log(_GAMMA)
_UNIFORM = ((np.arange(_DRAWS) + 0.5) / _DRAWS).astype(np.float32)


def weighted_samples(bags: Bags, weights: np.ndarray, k: int) -> np.ndarray:
    """The ``k``-th consistent weighted sample of every text; all texts must have a shingle.

    A sample is a shingle together with the step of its weight's scale.
    """
    draw = (bags.shingles ^ _SEEDS[k]) * (_SEEDS[k] | np.uint64(1))
    r = _GAMMA[draw >> np.uint64(52)]
    beta = _UNIFORM[(draw >> np.uint64(40)) & np.uint64(_DRAWS - 1)]
    step = np.floor(np.log(weights) / r + beta)
    log_a = _LOG_GAMMA[(draw >> np.uint64(28)) & np.uint64(_DRAWS - 1)] - r * (step - beta + 1)
    # Made positive, floats sort as their bits do; the position below them settles ties by shingle.
    ranked = (log_a + np.float32(128)).view(np.uint32).astype(np.uint64) << np.uint64(32)
    ranked |= np.arange(len(ranked), dtype=np.uint64)
    at = (np.minimum.reduceat(ranked, bags.first[:-1]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    return mix(bags.shingles[at] + (step[at].astype(np.int64).view(np.uint64) << np.uint64(52)))


def _sum_by_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    total = np.concatenate((np.zeros(1, values.dtype), np.cumsum(values)))
    return total[first[1:]] - total[first[:-1]]


def idf_of_counts(n: np.ndarray, total: int) -> np.ndarray:
    """Weights of shingles in ``n`` of ``total`` documents."""
    idf = 1 - np.log(n) / np.log(max(total, 2))
    return (1 + (1 + _LEVELLING) * idf / (idf + _LEVELLING)).astype(np.float32)


@dataclass
class Idf:
    """Weights of the listed shingles; one in a single document weighs 2, as do all that are not listed."""

    shingles: np.ndarray  # ascending
    weights: np.ndarray

    def of(self, shingles: np.ndarray) -> np.ndarray:
        found = np.full(len(shingles), 2, dtype=np.float32)
        at, known = _positions(self.shingles, shingles)
        found[known] = self.weights[at]
        return found

    def unlisted(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The other shingles of ``texts``, ascending, and in how many of these texts each lies."""
        found = [bags.shingles for _, bags in _bag_chunks(texts)]
        shingles, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *found]), return_counts=True)
        others = np.ones(len(shingles), dtype=bool)
        others[_positions(self.shingles, shingles)[1]] = False
        return shingles[others], n[others]

    def extended(self, shingles: np.ndarray, weights: np.ndarray) -> Idf:
        """A list that holds further shingles too."""
        shingles = np.concatenate((self.shingles, shingles))
        order = np.argsort(shingles, kind="stable")
        return Idf(shingles[order], np.concatenate((self.weights, weights))[order])


def _positions(listed: np.ndarray, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where in the ascending list the listed ones of ``shingles`` stand, and which these are."""
    if not len(listed):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    at = np.minimum(np.searchsorted(listed, shingles), len(listed) - 1)
    known = np.flatnonzero(listed[at] == shingles)
    return at[known], known


class LossyCount:
    """In how many texts each shingle lies, forgetting those in less than ``share`` of the texts so far."""

    def __init__(self, share: float) -> None:
        self.share = share
        self.texts = 0
        self.waiting: list[np.ndarray] = []
        self.waiting_texts = 0
        self.shingles = np.zeros(0, np.uint64)
        self.counts = np.zeros((0, 2), np.int64)  # texts counted, and those that may have been forgotten before

    def add(self, shingles: np.ndarray, texts: int) -> None:
        self.waiting.append(shingles)
        self.waiting_texts += texts
        if self.waiting_texts >= _COUNTED_TEXTS or sum(map(len, self.waiting)) >= _COUNTED_SHINGLES:
            self._merge()

    def _merge(self) -> None:
        if not self.waiting:
            return
        new, n = np.unique(np.concatenate(self.waiting), return_counts=True)
        forgotten = np.full(len(new), int(self.share * self.texts))
        at, known = _positions(self.shingles, new)
        n[known] += self.counts[at, 0]
        forgotten[known] = self.counts[at, 1]
        others = np.setdiff1d(np.arange(len(self.shingles)), at, assume_unique=True)
        shingles = np.concatenate((new, self.shingles[others]))
        counts = np.concatenate((np.stack((n, forgotten), axis=1), self.counts[others]))
        self.texts += self.waiting_texts
        self.waiting, self.waiting_texts = [], 0
        kept = np.flatnonzero(counts.sum(axis=1) >= self.share * self.texts)
        kept = kept[np.argsort(shingles[kept])]
        self.shingles, self.counts = shingles[kept], counts[kept]

    def often(self) -> tuple[np.ndarray, np.ndarray]:
        """Shingles counted in at least ``share`` of all texts, and their counts."""
        self._merge()
        found = self.counts[:, 0] >= self.share * self.texts
        return self.shingles[found], self.counts[found, 0]


def _maybe_frequent(docs: DataFrame, total: int) -> np.ndarray:
    """A list, in ascending order, that holds every shingle in at least ``FREQUENT`` of the ``total`` documents.

    Each task keeps one lossy count (Manku and Motwani, 2002) over all its texts
    and reports the shingles in an eighth of that share of them.  What it dropped
    or left unreported is under a quarter of the wanted count, so three quarters
    must have been reported, which bounds the list whatever the table's size.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frequent = LossyCount(FREQUENT / 8)
        for batch in batches:
            for _, bags in _bag_chunks(batch["text"].tolist()):
                frequent.add(bags.shingles, len(bags.first) - 1)
        shingles, n = frequent.often()
        yield pd.DataFrame({"shingle": shingles.view(np.int64), "n": n})

    # Small partitions are read together, as a few texts would report all they hold.
    together = docs.select("text").coalesce(max(1, total // _COUNTED_TEXTS))
    reported = together.mapInPandas(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    rows = reported.where(F.col("n") >= 0.75 * FREQUENT * total).select("shingle").toPandas()
    return np.sort(rows["shingle"].to_numpy(np.int64).view(np.uint64))


def idf_weights(docs: DataFrame) -> Idf:
    """Weights of the shingles in more than ``FREQUENT`` of the documents; ``signatures`` adds those of all others."""
    total = docs.count()
    listed = _maybe_frequent(docs, total)
    shared = docs.sparkSession.sparkContext.broadcast(listed)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(len(shared.value), dtype=np.int64)
        for batch in batches:
            for _, bags in _bag_chunks(batch["text"].tolist()):
                seen += np.bincount(_positions(shared.value, bags.shingles)[0], minlength=len(seen))
        used = np.flatnonzero(seen)
        yield pd.DataFrame({"place": used, "n": seen[used]})

    if not len(listed):
        return Idf(listed, np.zeros(0, np.float32))
    rows = docs.select("text").mapInPandas(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toPandas()
    rows = rows[rows["n"] > FREQUENT * total].sort_values("place")
    return Idf(listed[rows["place"].to_numpy(np.int64)], idf_of_counts(rows["n"].to_numpy(np.float64), total))


def _packed(values: np.ndarray) -> bytes:
    """64-bit values, compressed with their high bytes apart from the low ones."""
    planes = values.astype(np.uint64).view(np.uint8).reshape(-1, 8).T
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def _unpacked(packed: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed, 8 * n, codec="zstd", asbytes=True), dtype=np.uint8)
    return np.ascontiguousarray(planes.reshape(8, n).T).view(np.uint64)[:, 0]


def document_counts(texts: DataFrame, idf: Idf, parts: int) -> DataFrame:
    """``chunk, part, size, counts``: in how many of all ``texts(chunk, text)`` the shingles of each chunk lie.

    The counts of a chunk, in the order of ``part``, stand for what ``Idf.unlisted``
    finds in its texts.  Each of the ``parts``, a power of two, is a range of shingles.
    """
    shared = texts.sparkSession.sparkContext.broadcast(idf)
    edges = np.arange(parts + 1, dtype=np.uint64) * np.uint64((1 << _SHINGLE_BITS) // parts)

    def send(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        shingles, n = shared.value.unlisted(rows["text"].tolist())
        cuts = np.searchsorted(shingles, edges)
        found = [
            (key[0], part, end - begin, _packed(np.diff(shingles[begin:end], prepend=np.uint64(0))), _packed(n[begin:end]))
            for part, (begin, end) in enumerate(zip(cuts, cuts[1:])) if begin < end
        ]
        return pd.DataFrame(found, columns=["chunk", "part", "size", "steps", "counts"])

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        shingles = np.concatenate([np.cumsum(_unpacked(*r), dtype=np.uint64) for r in zip(rows["steps"], rows["size"])])
        _, place = np.unique(shingles, return_inverse=True)
        n = np.concatenate([_unpacked(*r) for r in zip(rows["counts"], rows["size"])])
        total = np.bincount(place, weights=n)[place]
        counts = [_packed(own) for own in np.split(total, np.cumsum(rows["size"])[:-1])]
        return rows[["chunk", "part", "size"]].assign(counts=counts)

    sent = texts.groupBy("chunk").applyInPandas(send, "chunk long, part int, size int, steps binary, counts binary")
    return sent.groupBy("part").applyInPandas(count, "chunk long, part int, size int, counts binary")


def signatures(docs: DataFrame, idf: Idf) -> DataFrame:
    """``doc_id, text_hash, text_key, bands, weights`` of every text with a word.

    Equal keys mean equal shingles and counts.  ``weights`` are those of the text's
    distinct shingles in ascending order, by their counts in all documents.
    """
    total, chars = docs.agg(F.count("*"), F.coalesce(F.sum(F.length("text")), F.lit(0))).first()
    shared = docs.sparkSession.sparkContext.broadcast(idf)
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select(
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(chars // _GROUP_CHARS + 1)).alias("chunk"),
        F.col("doc_id").isNotNull().alias("named"),
        # Without nulls, whole numbers stay whole in pandas.
        F.coalesce("doc_id", F.lit(0).cast(kind)).alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
        "text",
    )
    counted = document_counts(texts, idf, 1 << (chars // (2 * _GROUP_CHARS)).bit_length())

    def sign(rows: pd.DataFrame, counted: pd.DataFrame) -> pd.DataFrame:
        shingles, _ = shared.value.unlisted(rows["text"].tolist())
        counted = counted.sort_values("part")
        n = [_unpacked(*r) for r in zip(counted["counts"], counted["size"])]
        weighed = shared.value.extended(shingles, idf_of_counts(np.concatenate([np.zeros(0, np.uint64), *n]), total))
        rows = rows[rows["named"]]
        signed = [pd.DataFrame(columns=["doc_id", "text_hash", "text_key", "bands", "weights"])]
        for begin, bags in _bag_chunks(rows["text"].tolist()):
            worded = np.flatnonzero(np.diff(bags.first))
            if not len(worded):
                continue
            bags = Bags(bags.shingles, bags.counts, np.append(bags.first[worded], len(bags.shingles)))
            weights = bags.counts.astype(np.float32) * weighed.of(bags.shingles)
            samples = [weighted_samples(bags, weights, k) for k in range(BANDS * BAND_ROWS)]
            bands = []
            for b in range(BANDS):
                band = np.full(len(worded), b, dtype=np.uint64)
                for sample in samples[b * BAND_ROWS : (b + 1) * BAND_ROWS]:
                    band = mix(band * np.uint64(31) + sample)
                bands.append(band)
            salted = [mix(bags.shingles * np.uint64(2 * i + 3) + bags.counts.astype(np.uint64)) for i in range(2)]
            keys = np.stack([_sum_by_text(s, bags.first) for s in salted], axis=1)
            signed.append(rows[["doc_id", "text_hash"]].iloc[begin + worded].assign(
                text_key=[k.tobytes() for k in keys],
                bands=list(np.stack(bands, axis=1).view(np.int64)),
                weights=[weights[i:j].tobytes() for i, j in zip(bags.first, bags.first[1:])],
            ))
        return pd.concat(signed[1:] or signed)

    return texts.groupBy("chunk").cogroup(counted.groupBy("chunk")).applyInPandas(
        sign, f"doc_id {kind}, text_hash long, text_key binary, bands array<long>, weights binary"
    )


def bucket_members(nodes: DataFrame) -> DataFrame:
    """``bucket, node, leader, n``: the members of buckets with ``n > 1`` nodes, without the leader itself, for ``nodes(node, bands)``."""
    members = nodes.select("node", F.explode("bands").alias("bucket"))
    leader = F.min_by("node", F.xxhash64("node", "bucket"))
    leaders = members.groupBy("bucket").agg(leader.alias("leader"), F.count("*").alias("n")).where("n > 1")
    return members.join(leaders, "bucket").where("node <> leader")


def leader_pairs(members: DataFrame) -> DataFrame:
    """``a, b``: every node of a bucket with the bucket's leader."""
    return members.select(F.least("node", "leader").alias("a"), F.greatest("node", "leader").alias("b")).distinct()


def _profiles(docs: DataFrame, idf: Idf) -> DataFrame:
    """``node, shingles, weights``: each text's distinct shingles as packed 32-bit numbers, and their weights.

    The weights are those of ``signatures`` if ``docs`` has them, else they go by ``idf``.
    """
    weighed = "weights" in docs.columns
    shared = docs.sparkSession.sparkContext.broadcast(idf)

    def profile(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for begin, bags in _bag_chunks(batch["text"].tolist()):
                rows = []
                if weighed:
                    weights = np.frombuffer(b"".join(batch["weights"].iloc[begin : begin + len(bags.first) - 1]), np.float32)
                else:
                    weights = bags.counts.astype(np.float32) * shared.value.of(bags.shingles)
                for i in range(len(bags.first) - 1):
                    own = slice(bags.first[i], bags.first[i + 1])
                    short, at = np.unique(bags.shingles[own].astype(np.uint32), return_index=True)
                    rows.append((batch["doc_id"].iloc[begin + i], short.tobytes(), weights[own][at].tobytes()))
                yield pd.DataFrame(rows, columns=["node", "shingles", "weights"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    columns = ["doc_id", "text", *(["weights"] if weighed else [])]
    return docs.select(columns).mapInPandas(profile, f"node {kind}, shingles binary, weights binary")


def candidate_profiles(pairs: DataFrame, docs: DataFrame, signed: DataFrame, idf: Idf) -> DataFrame:
    """Profiles of the documents that ``pairs(a, b)`` names, with the weights of ``signed``."""
    named = store(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "candidate_ids")
    weights = listed(signed.select("doc_id", "text_hash", "weights"), named).dropDuplicates(["doc_id", "text_hash"])
    texts = listed(docs.select("doc_id", "text"), named).withColumn("text_hash", F.xxhash64("text"))
    return store(_profiles(texts.join(weights, ["doc_id", "text_hash"]), idf), "shingle_profiles")


def _weighted(shingles: bytes, weights: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The shingles of a profile, or of several end to end, and their weights."""
    return np.frombuffer(shingles, dtype=np.uint32), np.frombuffer(weights, dtype=np.float32)


def similar_pairs(pairs: DataFrame, profiles: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Those of ``pairs(a, b)`` whose texts have at least the given weighted Jaccard similarity."""
    side = lambda name: profiles.select(F.col("node").alias(name), F.struct("shingles", "weights").alias(f"of_{name}"))

    @F.pandas_udf("double")
    def weighted_jaccard(left: pd.DataFrame, right: pd.DataFrame) -> pd.Series:
        found = []
        for x, y in zip(left.to_dict("records"), right.to_dict("records")):
            (s, v), (t, w) = _weighted(**x), _weighted(**y)
            _, i, j = np.intersect1d(s, t, assume_unique=True, return_indices=True)
            common = np.minimum(v[i], w[j]).sum(dtype=np.float64)
            found.append(common / (v.sum(dtype=np.float64) + w.sum(dtype=np.float64) - common))
        return pd.Series(found, dtype="float64")

    both = pairs.join(side("a"), "a").join(side("b"), "b")
    return both.where(weighted_jaccard("of_a", "of_b") >= similarity).select("a", "b")


def joining_links(
    shingles: np.ndarray, weights: np.ndarray, first: np.ndarray, label: np.ndarray, similarity: float
) -> list[tuple[int, int]]:
    """Pairs of similar texts that join all labels which any similar pair connects.

    Text ``i`` owns positions ``first[i]`` to ``first[i + 1]``; texts of one label
    are joined already.
    """
    known, code = np.unique(shingles, return_inverse=True)
    total = _sum_by_text(weights.astype(np.float64), first)
    own = np.zeros(len(known), weights.dtype)
    label, links = label.copy(), []
    for i in range(len(label) - 1):
        if (label[i:] == label[i]).all():
            break
        mine = slice(first[i], first[i + 1])
        later = slice(first[i + 1], first[-1])
        own[code[mine]] = weights[mine]
        common = _sum_by_text(np.minimum(weights[later], own[code[later]]).astype(np.float64), first[i + 1 :] - first[i + 1])
        own[code[mine]] = 0
        for j in i + 1 + np.flatnonzero(common >= similarity * (total[i] + total[i + 1 :] - common)):
            if label[j] != label[i]:
                links.append((i, int(j)))
                label[label == label[j]] = label[i]
    return links


def remaining_links(
    members: DataFrame, classes: DataFrame, profiles: DataFrame, similarity: float = SIMILARITY
) -> DataFrame:
    """``a, b``: links between ``classes(node, component)`` that the comparison with the leaders did not show."""
    kind = members.schema["node"].dataType.simpleString()
    placed = store(
        members.where("n > 2").join(classes, "node", "left")
        .select("bucket", "node", F.coalesce("component", "node").alias("component")), "bucket_classes"
    )
    split = placed.groupBy("bucket").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.ceil(F.count("*") / BLOCK).alias("blocks")
    ).where("low < high").select("bucket", "blocks")
    block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    # Every two blocks of a bucket meet in one cell; a bucket of one block is a cell.
    cells = (
        placed.join(split, "bucket").withColumn("block", block)
        .withColumn("other", F.explode(F.expr("filter(sequence(0, blocks - 1), x -> x <> block or blocks = 1)")))
        .select("bucket", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "node", "component")
    )

    def compare(cell: pd.DataFrame) -> pd.DataFrame:
        # Small classes first: once only one class is left, all pairs are done.
        label = pd.factorize(cell["component"])[0]
        order = np.lexsort((label, np.bincount(label)[label]))
        cell, label = cell.iloc[order], label[order]
        first = np.concatenate(([0], np.cumsum(cell["shingles"].map(len).to_numpy() // 4)))
        found, weights = _weighted(b"".join(cell["shingles"]), b"".join(cell["weights"]))
        node = cell["node"].to_numpy()
        links = joining_links(found, weights, first, label, similarity)
        return pd.DataFrame({"a": [node[i] for i, _ in links], "b": [node[j] for _, j in links]})

    return cells.join(profiles, "node").groupBy("bucket", "low", "high").applyInPandas(compare, f"a {kind}, b {kind}")


def near_copies(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id, class_id`` of every row; ``class_id`` is the smallest ``doc_id`` of the class."""
    idf = idf_weights(docs)
    signed = store(signatures(docs, idf), "text_samples")
    texts = store(
        signed.groupBy("text_key").agg(F.min("doc_id").alias("node"), F.first("bands").alias("bands")), "distinct_texts"
    )
    members = store(bucket_members(texts), "bucket_members")
    pairs = store(leader_pairs(members), "near_candidates")
    profiles = candidate_profiles(pairs, docs, signed, idf)
    links = store(similar_pairs(pairs, profiles, similarity), "near_links")
    more = remaining_links(members, components(links), profiles, similarity)
    links = links.unionByName(store(more, "more_near_links"))
    classes = (
        texts.select("text_key", "node").join(components(links), "node", "left")
        .select("text_key", F.coalesce("component", "node").alias("class_id"))
    )
    of_worded = signed.select("doc_id", "text_key").join(classes, "text_key").groupBy("doc_id").agg(F.min("class_id").alias("class_id"))
    return docs.select("doc_id").join(of_worded, "doc_id", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))


def keep_one_of_each(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` without the documents whose class has a smaller ``doc_id``."""
    copies = store(near_copies(docs, similarity).where("doc_id <> class_id").select("doc_id"), "near_copies")
    return not_listed(docs, copies)
