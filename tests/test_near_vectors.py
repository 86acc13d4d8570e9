"""Pairs of nearly equal vectors against brute force, and which cells meet."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators import near_vectors

SCHEMA = "categoryName string, id string, vectors array<float>, norm double"


def clustered(rng, clusters, members, spread, dimensions=32):
    centres = rng.normal(size=(clusters, dimensions))
    return np.concatenate([c + rng.normal(scale=spread, size=(members, dimensions)) for c in centres]).astype(np.float32)


def candidates(spark, vectors):
    rows = [
        ([None, "", "a", "b"][i % 4], f"p{i // 2}", v.tolist(), float(np.linalg.norm(v.astype(np.float64))))
        for i, v in enumerate(vectors)
    ]
    return spark.createDataFrame(rows, SCHEMA), rows


@pytest.mark.parametrize("spread, block_rows", [(0.05, 2_048), (0.1, 16), (0.4, 2_048)])
def test_pairs_equal_brute_force(spark, spread, block_rows):
    vectors = clustered(np.random.default_rng(1), 12, 30, spread)
    vectors[50:60] = vectors[49]
    table, rows = candidates(spark, vectors)
    got = near_vectors.pairs_above(table.repartition(4), 0.99, cell_rows=20, block_rows=block_rows).collect()
    units = vectors.astype(np.float64) / np.array([r[3] for r in rows])[:, None]
    order = lambda r: (r[1], r[0] is not None, r[0] or "")
    want = set()
    for i, j in zip(*np.nonzero(np.triu(units @ units.T >= 0.99, 1))):
        a, b = sorted((rows[i], rows[j]), key=order)
        want.add((a[1], a[0], b[1], b[0]))
    assert len(got) == len(want) and {tuple(r)[:4] for r in got} == want and want
    assert near_vectors.pairs_above(table.limit(0), 0.99).count() == 0


@pytest.mark.parametrize("block_rows", [2_048, 16])
def test_joining_pairs_connect_the_same_vectors(spark, block_rows):
    table, _ = candidates(spark, clustered(np.random.default_rng(6), 6, 60, 0.05))

    def found(joining):
        pairs = near_vectors.pairs_above(table, 0.99, cell_rows=90, block_rows=block_rows, joining=joining).collect()
        pairs = {((r.id_a, r.category_a), (r.id_b, r.category_b)) for r in pairs}
        group = {member: {member} for pair in pairs for member in pair}
        for a, b in pairs:
            if group[a] is not group[b]:
                group[a] |= group[b]
                group.update(dict.fromkeys(group[b], group[a]))
        return pairs, group

    (pairs, groups), (links, linked) = found(False), found(True)
    assert links < pairs and linked == groups and len(groups) > 300
    assert len(links) * (10 if block_rows > 100 else 2) < len(pairs)


def test_distant_groups_never_meet(spark):
    vectors = clustered(np.random.default_rng(2), 8, 50, 0.01)
    table, _ = candidates(spark, vectors)
    pivots = near_vectors._unit_rows(table.where((F.substring("id", 2, 9).cast("int") % 25) == 0).select("vectors").toPandas()["vectors"])
    placed = near_vectors.place_in_cells(table, pivots, 0.99).select("id", "cell").distinct().collect()
    groups = {}
    for r in placed:
        groups.setdefault(r.cell, set()).add(int(r.id[1:]) // 25)
    assert len(groups) >= 8 and all(len(g) == 1 for g in groups.values())


def test_sketches_are_short_and_never_farther_apart_than_the_vectors():
    rng = np.random.default_rng(4)
    vectors = clustered(rng, 5, 20, 0.1, 1536)
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    short = near_vectors.sketches(units)
    assert short.nbytes * 5 < units.nbytes
    apart = lambda rows: np.linalg.norm(rows[:, None].astype(np.float64) - rows, axis=2)
    assert (apart(short) <= apart(units) + near_vectors.SKETCH_ROUNDING).all()
