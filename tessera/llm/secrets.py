"""Find secrets in texts: long tokens as candidates, a random forest to drop the false ones.

Every run of at least ``MIN_LENGTH`` characters that keys are made of is a
candidate, which finds much that is no secret.  A forest trained on labelled
findings tells them apart by the candidate's length and make-up, how often it
switches between letters and digits, cases, vowels and consonants, how much of it
common words of the corpus cover, where the text comes from and which words stand
next to it.  Everything runs as DataFrame expressions and Spark ML stages.

Defined results for odd rows: null and empty texts have no candidate; a null
source is a source of its own; repeated rows are reported once each; when all
labelled findings are of one kind, every candidate is taken for that kind, and
without any nothing is reported; an empty table gives no findings.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.language_id import held_out

MIN_LENGTH = 16
CANDIDATE = rf"[A-Za-z0-9+/_\-]{{{MIN_LENGTH},}}={{0,2}}"
DICTIONARY_WORDS = 200
#: Labelled findings of each kind that training reads, about, when there are more.
FINDINGS_PER_LABEL = 10_000
TREES = 20
DEPTH = 8
CONTEXT_FEATURES = 256

#: Formats of keys that are known for certain, the second only after one of ``KEY_WORDS``.
KNOWN_KEY = r"^AKIA[0-9A-Z]{16}$"
HEX_VALUE = r"^[0-9A-Fa-f]{16,64}$"
KEY_WORDS = ("password", "token", "secret", "key")
#: Words in one case or with a capital first letter, or digits, also several joined by signs.
HARMLESS = r"^[+/_\-]*(([A-Z]?[a-z]+|[A-Z]+)([+/_\-]+|$))+$|^[0-9+/_\-]+$"

_NUMBERS = ("length", "digits", "capitals", "digit_switches", "case_switches", "vowel_switches", "covered")


def common_words(docs: DataFrame, words: int = DICTIONARY_WORDS) -> list[str]:
    """The most frequent words of three to eight ASCII letters over all texts."""
    each = docs.select(F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\b[a-z]{3,8}\b"), F.lit(0))).alias("word"))
    top = each.agg(F.expr(f"approx_top_k(word, {words}, {words * 50})").alias("top"))
    return [r.word for r in top.select(F.explode("top.item").alias("word")).collect()]  # at most ``words`` rows


def candidates(docs: DataFrame) -> DataFrame:
    """``doc_id, source, start, token, before, after`` of every candidate.

    ``start`` counts characters from 0; ``before`` and ``after`` are the
    neighbouring words in lower case, empty where there is none.
    """
    pattern = F.lit(CANDIDATE)
    # Splitting at the candidates gives the text between them, one piece more than there are candidates.
    hits = docs.where(F.col("text").rlike(CANDIDATE)).select(
        "doc_id", F.coalesce("source", F.lit("")).alias("source"),
        F.regexp_extract_all("text", pattern, F.lit(0)).alias("tokens"), F.split("text", CANDIDATE, -1).alias("pieces"),
    )
    starts = F.expr(
        "aggregate(zip_with(tokens, slice(pieces, 1, size(tokens)), (t, p) -> struct(char_length(p) AS gap, char_length(t) AS n)),"
        " struct(0 AS at, cast(array() AS array<int>) AS list),"
        " (s, x) -> struct(s.at + x.gap + x.n AS at, array_append(s.list, s.at + x.gap) AS list), s -> s.list)"
    )
    each = hits.withColumn("starts", starts).select("doc_id", "source", "starts", "pieces", F.posexplode("tokens").alias("i", "token"))
    near = lambda piece, pattern: F.lower(F.regexp_extract(piece, pattern, 1))
    return each.select(
        "doc_id", "source", F.get("starts", F.col("i")).alias("start"), "token",
        near(F.expr("right(get(pieces, i), 40)"), r"([A-Za-z]+)[^A-Za-z]*$").alias("before"),
        near(F.expr("left(get(pieces, i + 1), 40)"), r"^[^A-Za-z]*([A-Za-z]+)").alias("after"),
    )


def _switches(token: Column, *kinds: str) -> Column:
    """Changes between runs of the given character classes, per character."""
    for symbol, kind in zip("\u0001\u0002", kinds):
        token = F.regexp_replace(token, f"[{kind}]+", symbol)
    return F.regexp_count(token, F.lit("\u0001(?=\u0002)|\u0002(?=\u0001)"))


def with_features(found: DataFrame, dictionary: list[str]) -> DataFrame:
    """``found`` with the numbers that the forest looks at."""
    token, lower = F.col("token"), F.lower("token")
    n = F.char_length(token)
    share = lambda pattern: F.regexp_count(token, F.lit(pattern)) / n
    longest_first = "|".join(sorted(dictionary, key=lambda w: (-len(w), w))) or r"\z."
    return found.withColumns(
        {
            "length": n.cast("double"),
            "digits": share("[0-9]"),
            "capitals": share("[A-Z]"),
            "digit_switches": _switches(token, "0-9", "A-Za-z") / n,
            "case_switches": _switches(token, "A-Z", "a-z") / n,
            "vowel_switches": _switches(lower, "aeiou", "b-df-hj-np-tv-z") / n,
            "covered": 1 - F.char_length(F.regexp_replace(lower, longest_first, "")) / n,
        }
    )


def label_by_format(found: DataFrame) -> DataFrame:
    """``found`` with ``is_secret``: whether a candidate has the format of a key, or null where its format does not tell.

    Plain words and numbers that no key word precedes are harmless; any other
    candidate may be a key of a format not listed here.
    """
    token, named = F.col("token"), F.col("before").isin(*KEY_WORDS)
    known = token.rlike(KNOWN_KEY) | token.rlike(HEX_VALUE) & named
    return found.withColumn("is_secret", F.when(known, True).when(token.rlike(HARMLESS) & ~named, False))


def train(labelled: DataFrame, dictionary: list[str], seed: int = 42) -> PipelineModel | bool | None:
    """Forest for ``labelled``: candidates with a boolean ``is_secret``.

    About ``FINDINGS_PER_LABEL`` findings of each kind are read, those whose hash
    is low enough.  When there is only one kind, that kind is returned instead.
    """
    known = labelled.where("is_secret is not null")
    counts = {r.is_secret: r["count"] for r in known.groupBy("is_secret").count().collect()}  # two rows at most
    if len(counts) < 2:
        return next(iter(counts), None)
    limit = F.when(F.col("is_secret"), FINDINGS_PER_LABEL / counts[True]).otherwise(FINDINGS_PER_LABEL / counts[False])
    sample = known.where(F.pmod(F.xxhash64("doc_id", "start"), F.lit(1 << 30)) / (1 << 30) < limit)
    rows = with_features(sample, dictionary).withColumn("label", F.col("is_secret").cast("double")).cache()
    stages = [
        FeatureHasher(inputCols=["source", "before", "after"], outputCol="context", numFeatures=CONTEXT_FEATURES),
        VectorAssembler(inputCols=[*_NUMBERS, "context"], outputCol="features"),
        RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=seed, probabilityCol="chances"),
    ]
    model = Pipeline(stages=stages).fit(rows)
    rows.unpersist()
    return model


def scored(found: DataFrame, model: PipelineModel | bool | None, dictionary: list[str]) -> DataFrame:
    """``found`` with ``score``, the forest's chance that a candidate is a secret."""
    if not isinstance(model, PipelineModel):
        return found.withColumn("score", F.lit(float(bool(model))))
    judged = model.transform(with_features(found, dictionary))
    return judged.select(*found.columns, F.get(vector_to_array("chances"), F.lit(1)).alias("score"))


def find_secrets(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``doc_id, source, start, token, score`` of every candidate that is rather a secret than not.

    The forest learns from candidates that their format tells apart, outside a fifth
    of the documents that is held out, and then judges all.
    """
    dictionary = common_words(docs)
    found = candidates(docs)
    model = train(label_by_format(found.where(~held_out(F.col("doc_id")))), dictionary)
    return scored(found, model, dictionary).where(F.col("score") >= threshold).select("doc_id", "source", "start", "token", "score")
