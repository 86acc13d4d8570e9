"""Integer k-means that rules out most centroids by their distances to a few pivots.

The pivots span a simplex.  A vector's distances to them place it as the apex of
one more corner over that simplex, so its few apex coordinates stand for the
whole vector: the straight distance between two apexes never exceeds the true
distance, and the distance to the apex mirrored below the base never falls short
of it (Connor, Vadicamo and others, *Supermetric search*, 2019).  Apexes of all
vectors are computed once and kept.  In every round a centroid whose lower bound
exceeds another's upper bound can't be the nearest; only those left are compared,
in whole numbers, so the result is exact.

Every round reads the kept table once; tasks send sums per cluster, and only the
centroids reach the driver.

Defined results for odd rows: vectors that are null, of another length or with a
null or non-finite component are left out; a component beyond ``LARGEST`` counts
as that, which keeps squared distances within 64 bits; repeated rows are clustered
each; with fewer vectors than ``clusters`` each starts a cluster, and equal
starting centroids leave the later ones empty; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import store

CLUSTERS = 40
ROUNDS = 5
PIVOTS = 12
SCALE = 256
LARGEST = 1 << 27
_BLOCK = 2_048

RESULT = "cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"


@dataclass
class Simplex:
    """Pivots and the coordinates of their corners: corner ``i`` has ``i`` coordinates that are not zero."""

    pivots: np.ndarray
    corners: np.ndarray

    def apexes(self, vectors: np.ndarray) -> np.ndarray:
        """One coordinate per pivot for each row of ``vectors``; the last one is its height over the base."""
        squared = np.stack([((vectors - p) ** 2).sum(axis=1, dtype=np.float64) for p in self.pivots], axis=1)
        found = np.zeros((len(vectors), len(self.pivots)))
        for i in range(1, len(self.pivots)):
            corner = self.corners[i]
            inner = found[:, : i - 1] @ corner[: i - 1]
            found[:, i - 1] = ((squared[:, 0] - squared[:, i] + corner @ corner) / 2 - inner) / corner[i - 1]
        found[:, -1] = np.sqrt(np.maximum(squared[:, 0] - (found[:, :-1] ** 2).sum(axis=1), 0))
        return found


def build_simplex(candidates: np.ndarray, pivots: int = PIVOTS) -> Simplex:
    """The simplex over the first ``pivots`` candidates that do not lie in the span of those before."""
    simplex = Simplex(candidates[:1], np.zeros((1, 0)))
    for vector in candidates[1:]:
        if len(simplex.pivots) == pivots:
            break
        apex = simplex.apexes(vector[None])[0]
        if apex[-1] > 1e-2 * np.linalg.norm(apex):
            corners = np.pad(simplex.corners, ((0, 0), (0, 1)))
            simplex = Simplex(np.vstack((simplex.pivots, vector)), np.vstack((corners, apex)))
    return simplex


def nearest(vectors: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, simplex: Simplex) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centroid of every vector, the smallest number of equal ones, and its squared distance."""
    tops = simplex.apexes(centroids.astype(np.float64))
    base = ((apexes[:, None, :-1] - tops[None, :, :-1]) ** 2).sum(axis=2)
    lower = base + (apexes[:, None, -1] - tops[None, :, -1]) ** 2
    upper = base + (apexes[:, None, -1] + tops[None, :, -1]) ** 2
    # A little slack covers the rounding of the coordinates.
    scale = (apexes**2).sum(axis=1) + (tops**2).sum(axis=1).max()
    row, cluster = np.nonzero(lower <= (upper.min(axis=1) + 1e-9 * scale + 1)[:, None])
    distance = ((vectors[row] - centroids[cluster]) ** 2).sum(axis=1)
    order = np.lexsort((cluster, distance, row))
    best = order[np.searchsorted(row, np.arange(len(vectors)))]
    return cluster[best], distance[best]


def whole_numbers(embedding: Column, dimensions: int) -> Column:
    """Each component times ``SCALE``, rounded down; null for vectors that are left out."""
    usable = (F.size(embedding) == dimensions) & F.forall(
        embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    )
    scaled = F.transform(embedding, lambda x: F.greatest(F.least(F.floor(x.cast("double") * SCALE), F.lit(LARGEST)), F.lit(-LARGEST)))
    return F.when(usable, F.transform(scaled, lambda x: x.cast("int")))


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.int64)


def _with_apexes(vectors: DataFrame, simplex: Simplex) -> DataFrame:
    shared = vectors.sparkSession.sparkContext.broadcast(simplex)

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), _BLOCK):
                part = batch.iloc[at : at + _BLOCK]
                yield part.assign(apex=list(shared.value.apexes(_matrix(part["whole"]).astype(np.float64))))

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in vectors.schema)
    return vectors.mapInPandas(project, f"{schema}, apex array<double>")


def _assigned(part: pd.DataFrame, centroids: np.ndarray, simplex: Simplex) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    vectors = _matrix(part["whole"])
    return vectors, *nearest(vectors, np.stack(part["apex"].to_numpy()), centroids, simplex)


def next_centroids(kept: DataFrame, centroids: np.ndarray, simplex: Simplex) -> np.ndarray:
    """Exact means, rounded down, of the vectors nearest to each centroid; empty clusters keep theirs."""
    shared = kept.sparkSession.sparkContext.broadcast((centroids, simplex))

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        count = np.zeros(len(centroids), np.int64)
        total = np.zeros(centroids.shape, np.int64)
        for batch in batches:
            for at in range(0, len(batch), _BLOCK):
                vectors, cluster, _ = _assigned(batch.iloc[at : at + _BLOCK], *shared.value)
                count += np.bincount(cluster, minlength=len(count))
                np.add.at(total, cluster, vectors)
        used = np.flatnonzero(count)
        yield pd.DataFrame({"cluster": used, "n": count[used], "total": list(total[used])})

    sums = kept.select("whole", "apex").mapInPandas(add_up, "cluster int, n long, total array<long>")
    # Sums of many tasks may pass 64 bits, so they are added as decimals.
    parts = sums.select("cluster", "n", F.posexplode("total").alias("place", "part"))
    means = parts.groupBy("cluster", "place").agg(F.sum(F.col("part").cast("decimal(28,0)")).alias("total"), F.sum("n").alias("n"))
    moved = centroids.copy()
    for r in means.collect():  # one row for every component of a centroid
        moved[r.cluster, r.place] = int(r.total) // r.n
    return moved


def cluster_vectors(
    vectors: DataFrame, dimensions: int, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = 2
) -> DataFrame:
    """``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256`` of every usable row of ``vectors(vec_id, embedding)``.

    The vectors whose hashed ``seed:vec_id`` is smallest are the first centroids.
    """
    spark = vectors.sparkSession
    ident = F.col("vec_id").cast("string")  # pandas would turn nullable numbers into floats
    whole = vectors.select(ident.alias("vec_id"), whole_numbers(vectors["embedding"], dimensions).alias("whole")).where("whole is not null")
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce("vec_id", F.lit(""))).cast("binary"), 256)
    first = whole.orderBy(drawn, "whole").limit(clusters).collect()
    kind = vectors.schema["vec_id"].dataType.simpleString()
    if not first:
        return spark.createDataFrame([], f"vec_id {kind}, {RESULT}")
    centroids = np.array([r.whole for r in first], dtype=np.int64)
    simplex = build_simplex(centroids.astype(np.float64))
    kept = store(_with_apexes(whole, simplex), "vector_apexes")
    for _ in range(rounds):
        centroids = next_centroids(kept, centroids, simplex)
    shared = spark.sparkContext.broadcast((centroids, simplex))

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), _BLOCK):
                part = batch.iloc[at : at + _BLOCK]
                _, cluster, distance = _assigned(part, *shared.value)
                yield part[["vec_id"]].assign(cluster=cluster, distance=distance)

    placed = store(kept.mapInPandas(assign, "vec_id string, cluster int, distance long"), "vector_clusters")
    spread = placed.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).collect()  # a row per cluster
    digest = lambda c: hashlib.sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest()
    total = sum(r.cluster_inertia for r in spread)
    described = spark.createDataFrame(
        [(r.cluster, r.cluster_inertia, total, digest(r.cluster)) for r in spread],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    return placed.join(F.broadcast(described), "cluster").select(
        F.col("vec_id").cast(kind), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
