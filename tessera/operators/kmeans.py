"""Spherical k-means over unit embeddings, with a fixed start.

Each round is one distributed pass: every task scores its vectors against
the broadcast centroids (``k x dimensions`` doubles, bounded by ``k``),
assigns each to the closest centroid by cosine (ties to the smallest cluster)
and emits per-cluster partial sums; Spark sums the partials per cluster and
element, and the driver re-normalizes ``k`` means.  Only centroids cross the
driver, never vectors.  The input is checkpointed once so that rounds do not
recompute its lineage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.identity import ID, KEY
from tessera.session import ensure_checkpoint_dir

CLUSTERS = 40
MAX_ROUNDS = 20


def _stack(col: pd.Series) -> np.ndarray:
    return np.stack([np.asarray(v, dtype=np.float64) for v in col.to_numpy()])


def _normalize_rows(m: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(m, axis=1, keepdims=True)
    return np.divide(m, norms, out=np.zeros_like(m), where=norms > 0)


def _assign(x: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cluster of greatest cosine (first on ties) and that cosine."""
    xn = np.linalg.norm(x, axis=1)
    cn = np.linalg.norm(centroids, axis=1)
    cos = (x @ centroids.T) / np.outer(xn, cn)
    best = np.argmax(cos, axis=1)
    return best, cos[np.arange(len(best)), best]


def _partial_sums(bc, dims: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        centroids = bc.value
        k = centroids.shape[0]
        sums = np.zeros((k, dims))
        counts = np.zeros(k, dtype=np.int64)
        for batch in batches:
            if batch.empty:
                continue
            x = _stack(batch["vectors"])
            best, _ = _assign(x, centroids)
            np.add.at(sums, best, x)
            counts += np.bincount(best, minlength=k)
        used = np.nonzero(counts)[0]
        if len(used):
            yield pd.DataFrame(
                {"cluster": used.astype(np.int32), "n": counts[used], "s": [sums[c].tolist() for c in used]}
            )

    return run


def _assignments(bc, scored_by):
    """Clusters by the centroids ``bc``, with the cosine to each cluster's centroid in ``scored_by``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            x = _stack(batch["vectors"])
            best, _ = _assign(x, bc.value)
            own = scored_by.value[best]
            score = np.einsum("ij,ij->i", x, own) / (np.linalg.norm(x, axis=1) * np.linalg.norm(own, axis=1))
            yield pd.DataFrame(
                {KEY: batch[KEY], ID: batch[ID], "cluster": best.astype(np.int32), "score": score.astype(np.float64)}
            )

    return run


def cluster_sums(units: DataFrame, bc, dims: int) -> DataFrame:
    """Per cluster: element-wise sum of member vectors (one row per cluster)."""
    partial = units.select("vectors").mapInPandas(_partial_sums(bc, dims), "cluster int, n bigint, s array<double>")
    flat = partial.select("cluster", F.posexplode("s").alias("pos", "x"))
    per_element = flat.groupBy("cluster", "pos").agg(F.sum("x").alias("x"))
    packed = per_element.groupBy("cluster").agg(F.sort_array(F.collect_list(F.struct("pos", "x"))).alias("_e"))
    return packed.select("cluster", F.transform("_e", lambda e: e["x"]).alias("s"))


# Centroid moves smaller than this come from summation order alone: no assignment changed.
UNCHANGED_TOLERANCE = 1e-12


def spherical_kmeans(units: DataFrame, k: int = CLUSTERS, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """``(categoryName, id, cluster, score)`` for every vector of ``units``.

    ``units`` holds ``categoryName, id, vectors``.  Cluster ``c`` starts at the
    unit vector of the ``c``-th row ordered by id, then categoryName (nulls
    first); ``k`` shrinks to the row count when there are fewer rows.  A
    cluster left empty keeps its centroid.  Rounds stop when no assignment
    changes (the centroids no longer move) or after ``max_rounds``.
    """
    spark = units.sparkSession
    ensure_checkpoint_dir(spark)
    units = units.select(KEY, ID, "vectors").checkpoint(eager=True)
    seeds = units.orderBy(F.col(ID).asc(), F.col(KEY).asc_nulls_first()).limit(k).select("vectors").collect()
    if not seeds:
        return units.select(KEY, ID, F.lit(0).alias("cluster"), F.lit(0.0).alias("score")).limit(0)
    centroids = _normalize_rows(np.array([np.asarray(r[0], dtype=np.float64) for r in seeds]))
    dims = centroids.shape[1]
    assigned_by = centroids
    for _ in range(max_rounds):
        assigned_by = centroids
        bc = spark.sparkContext.broadcast(centroids)
        updated = centroids.copy()
        # One row per cluster: at most k rows of dims doubles.
        table = cluster_sums(units, bc, dims).toArrow()
        clusters = table.column("cluster").to_numpy()
        if len(clusters):
            sums = np.stack(table.column("s").to_pylist()).astype(np.float64)
            updated[clusters] = _normalize_rows(sums)
        bc.unpersist()
        moved = not np.allclose(updated, centroids, rtol=0.0, atol=UNCHANGED_TOLERANCE)
        centroids = updated
        if not moved:
            break
    # The last round's assignment, scored against the centroids it led to.
    last, bc = spark.sparkContext.broadcast(assigned_by), spark.sparkContext.broadcast(centroids)
    return units.mapInPandas(_assignments(last, bc), f"{KEY} string, {ID} string, cluster int, score double")
