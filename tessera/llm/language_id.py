"""Language identification by prediction by partial matching (PPM).

Each language has a tree of byte contexts up to three bytes long.  A context
that the language has shown gives a seen byte its share of the counts and
leaves an escape share (method C: one count per distinct byte) to the next
shorter context, down to equal chances for all bytes.  The counts are frozen
after training, so the exact code length of a text under a language is a sum of
table entries, and the language with the shortest code wins.

Training reads about ``DOCS_PER_LANGUAGE`` labelled documents of each language,
picked by a hash of their id; prediction reads every whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.shingles import in_chunks

UNDETERMINED = "und"
DOCS_PER_LANGUAGE = 1_000
ORDER = 3
#: Times a context must occur in the sample to have a node of its own.
MIN_CONTEXT = 4
#: Bytes scored in one go, so that memory does not follow the length of a text.
SCORED_BYTES = 1 << 17

_PAD = b"\0" * ORDER


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a fifth of all, chosen by its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


@dataclass
class Model:
    """Code lengths of every byte symbol after every context, for each language."""

    languages: list[str]
    symbol: np.ndarray  # byte -> symbol; 0 for bytes never seen
    node: np.ndarray  # last three symbols -> longest known context
    bits: np.ndarray  # (context * symbols + symbol, language) -> bits

    def code_lengths(self, texts: list[str]) -> np.ndarray:
        """Bits that each text takes under each language."""
        raw = [_PAD + t.lower().encode("utf-8", "replace") for t in texts]
        data = np.frombuffer(b"".join(raw), dtype=np.uint8)
        n = int(self.symbol.max()) + 1
        sizes = np.array([len(r) for r in raw])
        begin = np.cumsum(sizes) - sizes
        total = np.zeros((len(texts), len(self.languages)))
        for at in range(0, len(data) - ORDER, SCORED_BYTES):
            s = self.symbol[data[at : at + SCORED_BYTES + ORDER]]
            context = (s[:-3] * n + s[1:-2]) * n + s[2:-1]
            bits = self.bits[self.node[context] * n + s[3:]]
            running = np.concatenate((np.zeros((1, len(self.languages))), np.cumsum(bits, axis=0, dtype=np.float64)))
            # The part of each text that lies in this piece; the padding between texts counts for none.
            first, last = (np.clip(edge - at, 0, len(bits)) for edge in (begin, begin + sizes - ORDER))
            total += running[last] - running[first]
        return total

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The language of each text and the chance it has if all are equally likely before."""
        names = np.full(len(texts), UNDETERMINED, dtype=object)
        score = np.zeros(len(texts))
        if self.languages:
            lettered = [i for i, t in enumerate(texts) if t and any(map(str.isalpha, t))]
            for first, chunk in in_chunks([texts[i] for i in lettered]):
                bits = self.code_lengths(chunk)
                best = bits.argmin(axis=1)
                at = lettered[first : first + len(chunk)]
                names[at] = [self.languages[b] for b in best]
                score[at] = 1 / np.exp2(np.maximum(bits.min(axis=1, keepdims=True) - bits, -1000)).sum(axis=1)
        return names.tolist(), score


def build_model(counts: pd.DataFrame) -> Model:
    """Model of the counts ``n`` of every four-byte run ``gram`` (big-endian) in each ``lang``."""
    languages = sorted(counts["lang"].unique())
    if not languages:
        return Model([], np.zeros(256, np.int64), np.zeros(1, np.int64), np.zeros((1, 0), np.float32))
    gram = counts["gram"].to_numpy(np.int64)
    lang = np.searchsorted(languages, counts["lang"].to_numpy(object).astype(str))
    seen = np.unique((gram[:, None] >> np.array([24, 16, 8, 0])) & 255)
    symbol = np.zeros(256, np.int64)
    symbol[seen] = np.arange(1, len(seen) + 1)
    n = len(seen) + 1
    run = symbol[(gram[:, None] >> np.array([24, 16, 8, 0])) & 255]
    times = counts["n"].to_numpy()
    chance = np.full((1, n, len(languages)), 1 / 256)  # equal chances stand before the shortest context
    node = np.zeros(1, np.int64)  # last ``order`` symbols -> row of ``chance``
    for order in range(ORDER + 1):
        context = np.zeros(len(run), np.int64)
        for column in range(ORDER - order, ORDER):
            context = context * n + run[:, column]
        known, row = np.unique(context, return_inverse=True)
        frequent = np.bincount(row, times) >= (MIN_CONTEXT if order else 0)
        known, inside = known[frequent], frequent[row]
        row = (np.cumsum(frequent) - 1)[row]
        count = np.zeros((len(known), n, len(languages)))
        np.add.at(count, (row[inside], run[inside, ORDER], lang[inside]), times[inside])
        distinct = (count > 0).sum(axis=1, keepdims=True)
        mass = np.maximum(count.sum(axis=1, keepdims=True) + distinct, 1)
        escape = np.where(distinct > 0, distinct / mass, 1.0)
        shorter = node[known % n ** (order - 1)] if order else np.zeros(1, np.int64)
        node = np.tile(node, n) if order else node
        node[known] = len(chance) + np.arange(len(known))
        chance = np.concatenate((chance, np.where(count > 0, count / mass, escape * chance[shorter])))
    return Model(languages, symbol, node, -np.log2(chance.reshape(-1, len(languages))).astype(np.float32))


def _count_grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for lang, rows in batch.groupby("lang"):
            for _, chunk in in_chunks(rows["text"]):
                raw = b"".join(_PAD + t.lower().encode("utf-8", "replace") for t in chunk)
                b = np.frombuffer(raw, dtype=np.uint8).astype(np.uint32)
                gram, n = np.unique((b[:-3] << 24) | (b[1:-2] << 16) | (b[2:-1] << 8) | b[3:], return_counts=True)
                yield pd.DataFrame({"lang": lang, "gram": gram.astype(np.int64), "n": n})


def train(labelled: DataFrame, docs_per_language: int = DOCS_PER_LANGUAGE) -> Model:
    """Model of the ``text`` and ``lang`` of labelled documents.

    A language's sample is the documents whose hashed id falls below the share
    that brings their expected number to ``docs_per_language``.  The counts that
    reach the driver are bounded by the sample, not the table.
    """
    usable = labelled.select("doc_id", "text", "lang").where("lang is not null and text is not null and doc_id is not null")
    shares = usable.groupBy("lang").agg((F.lit(docs_per_language) / F.count("*")).alias("share"))  # a row per language
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    sample = usable.join(F.broadcast(shares), "lang").where(place < F.col("share"))
    grams = sample.select("lang", "text").mapInPandas(_count_grams, "lang string, gram long, n long")
    return build_model(grams.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())


def predict_with(model: Model, docs: DataFrame) -> Column:
    """Column ``lang_pred, score`` of each ``text`` of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        names, score = shared.value.predict(texts.tolist())
        return pd.DataFrame({"lang_pred": names, "score": score})

    return predict(docs["text"])


def identify_languages(docs: DataFrame) -> DataFrame:
    """``doc_id, held_out, lang_pred, score`` of every row, learnt from those not held out.

    ``lang_pred`` is ``und`` with score 0 for a text that is null or has no
    letter, and for every text when nothing was labelled.
    """
    outside = held_out(docs["doc_id"])
    model = train(docs.where(~outside))
    return docs.select("doc_id", outside.alias("held_out"), predict_with(model, docs).alias("found")).select(
        "doc_id", "held_out", "found.*"
    )


def keep_identified(docs: DataFrame) -> DataFrame:
    """``docs`` without null texts and those without a letter, and with a missing ``lang`` filled in.

    The language is learnt from the labelled documents; when there are none, ``lang`` stays null.
    """
    model = train(docs.where(~held_out(docs["doc_id"])))
    lettered = docs.where(F.col("text").rlike(r"\p{L}"))
    if not model.languages:
        return lettered
    return lettered.withColumn("lang", F.coalesce("lang", predict_with(model, lettered)["lang_pred"]))
