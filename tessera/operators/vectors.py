"""Vector container operators: validation, normalization, single-query search,
category centroids and drift against the catalog.

Only rows whose embedding passes the container's vector policy (status
``ok``) take part in search or coding.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import vectors as vf
from tessera.functions.identity import ID, KEY
from tessera.operators.catalog import current_catalog, products_of
from tessera.operators.topn import top_n, top_n_per_group

OK = "ok"
DEFAULT_K = 10


def current_vectors(vector_docs: DataFrame, dimensions: int = vf.DIMENSIONS) -> DataFrame:
    """One row per identity (last writer wins), labelled with its vector status and norm."""
    current = current_catalog(vector_docs)
    status = vf.vector_status(F.col("vectors"), dimensions)
    labelled = current.withColumn("status", status)
    has_norm = F.col("status").isin(OK, "zero_norm")
    return labelled.withColumn("norm", F.when(has_norm, vf.norm(F.col("vectors"))))


def validate_vectors(vector_docs: DataFrame, dimensions: int = vf.DIMENSIONS) -> DataFrame:
    """``(categoryName, id, status, norm)`` for every current vector document."""
    return current_vectors(vector_docs, dimensions).select(KEY, ID, "status", "norm")


def valid_vectors(vector_docs: DataFrame, dimensions: int = vf.DIMENSIONS) -> DataFrame:
    """Current documents whose vectors are ``ok``, with their norm."""
    return current_vectors(vector_docs, dimensions).where(F.col("status") == OK)


def normalize_vectors(vector_docs: DataFrame, dimensions: int = vf.DIMENSIONS) -> DataFrame:
    """Unit-length float copies of every valid embedding."""
    ok = valid_vectors(vector_docs, dimensions)
    return ok.select(KEY, ID, vf.unit(F.col("vectors"), F.col("norm")).alias("vectors"))


def query_is_valid(v, dimensions: int = vf.DIMENSIONS):
    return vf.vector_status(v, dimensions) == OK


def vector_top_k(
    candidates: DataFrame,
    query: list[float] | None,
    k: int | None = None,
    category: str | None = None,
    dimensions: int = vf.DIMENSIONS,
) -> DataFrame:
    """Exact cosine neighbours of one query vector among ``ok`` candidates.

    ``category`` None searches all partition keys.  A query that is not
    ``dimensions`` finite numbers has no neighbours.  The query is one bounded
    vector, inlined as a literal, so scoring is a projection followed by a
    per-task top-k (``TakeOrderedAndProject``).
    """
    k = DEFAULT_K if k is None else k
    if category is not None:
        candidates = candidates.where(F.col(KEY) == F.lit(category))
    if query is None or k <= 0 or len(query) != dimensions or None in query:
        return candidates.limit(0).select(
            F.lit(0).alias("rank"), KEY, ID, F.lit(0.0).alias("score")
        )
    # One JSON literal keeps the plan small; a literal per element would not.
    q = F.from_json(F.lit(json.dumps([float(x) for x in query])), "array<float>")
    scored = candidates.where(query_is_valid(q, dimensions)).withColumn(
        "score", F.try_divide(vf.dot(F.col("vectors"), q), F.col("norm") * vf.norm(q))
    )
    order = [F.col("score").desc(), F.col(ID).asc(), F.col(KEY).asc()]
    return top_n(scored, order, k).select("rank", KEY, ID, "score")


def elementwise_mean(df: DataFrame, group: list[str], vec: str) -> DataFrame:
    """Per group: count and element-wise mean vector (double), computed map-side.

    Group columns must be non-null (encode null keys first).

    Elements are exploded with their position and averaged per
    ``(group, position)``; partial aggregation folds every task's rows to one
    row per group and position before the shuffle.
    """
    flat = df.select(*group, F.posexplode(vec).alias("_pos", "_x"))
    means = flat.groupBy(*group, "_pos").agg(F.avg(F.col("_x").cast("double")).alias("_m"))
    packed = means.groupBy(*group).agg(F.sort_array(F.collect_list(F.struct("_pos", "_m"))).alias("_e"))
    counts = df.groupBy(*group).agg(F.count(F.lit(1)).alias("n"))
    joined = counts.join(packed, group)
    return joined.select(*group, "n", F.transform("_e", lambda e: e["_m"]).alias("mean"))


def category_vector_centroids(vector_docs: DataFrame, dimensions: int = vf.DIMENSIONS) -> DataFrame:
    """Per category: members, mean unit vector (float) and mean cosine to it."""
    units = normalize_vectors(vector_docs, dimensions)
    keyed = units.withColumn("_key", F.coalesce(F.concat(F.lit("k"), F.col(KEY)), F.lit("n")))
    means = elementwise_mean(keyed, ["_key"], "vectors").select(
        "_key", "n", F.transform("mean", lambda x: x.cast("float")).alias("centroid")
    )
    members = keyed.join(means, "_key")
    cos = vf.cosine_similarity(F.col("vectors"), F.col("centroid"))
    return members.groupBy("_key").agg(
        F.any_value(KEY).alias(KEY),
        F.any_value("n").alias("n"),
        F.any_value("centroid").alias("centroid"),
        F.avg(cos).alias("mean_cosine"),
    ).select(KEY, "n", "centroid", "mean_cosine")


def centroid_outlier_products(vector_docs: DataFrame, n: int = 5, min_members: int = 10) -> DataFrame:
    """Members farthest from their category's centroid, per category of ``min_members`` or more."""
    units = normalize_vectors(vector_docs).where(F.col(KEY).isNotNull())
    cents = category_vector_centroids(vector_docs).where(F.col(KEY).isNotNull() & (F.col("n") >= min_members))
    scored = units.join(cents.select(KEY, "centroid"), KEY).withColumn(
        "score", vf.cosine_similarity(F.col("vectors"), F.col("centroid"))
    )
    ranked = top_n_per_group(scored, [KEY], [F.col("score").asc(), F.col(ID).asc()], n)
    return ranked.select(KEY, "rank", ID, "score")


def vector_catalog_drift(vector_docs: DataFrame, catalog_docs: DataFrame) -> DataFrame:
    """Each current vector document against its current catalog product."""
    vec = current_vectors(vector_docs).select(KEY, ID, F.col("currentPrice").alias("vector_price"), F.col("name").alias("_vname"))
    products = products_of(current_catalog(catalog_docs)).select(
        F.col(KEY).alias("_ckey"), F.col(ID).alias("_cid"), F.col("currentPrice").alias("catalog_price"),
        F.col("name").alias("_cname"),
    )
    joined = vec.join(products, vec[KEY].eqNullSafe(products["_ckey"]) & (vec[ID] == products["_cid"]), "left")
    status = (
        F.when(F.col("_cid").isNull(), "missing_in_catalog")
        .when(~F.col("catalog_price").eqNullSafe(F.col("vector_price")), "price_differs")
        .when(~F.col("_cname").eqNullSafe(F.col("_vname")), "name_differs")
        .otherwise("same")
    )
    return joined.select(KEY, ID, status.alias("status"), "catalog_price", "vector_price")

