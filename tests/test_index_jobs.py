"""Quantizer, approximate search, clustering and vector loads, checked by brute force."""

import numpy as np
import pytest

from tessera.operators import kmeans
from tessera.plans import vector_jobs as vj
from tests.conftest import data_root


@pytest.fixture(scope="module")
def data_dir():
    return f"{data_root()}/sf0.01"


def _answers(df, key="query_id"):
    out = {}
    for r in df.collect():
        out.setdefault(r[key] if isinstance(key, str) else tuple(r[k] for k in key), []).append(r)
    return out


def brute_force_kmeans(rows, k, rounds=20):
    rows = sorted(rows, key=lambda r: (r["id"], r["categoryName"] is not None, r["categoryName"] or ""))
    x = np.array([np.asarray(r["vectors"], dtype=np.float64) for r in rows])
    k = min(k, len(x))
    c = x[:k] / np.linalg.norm(x[:k], axis=1, keepdims=True)
    assign = None
    for _ in range(rounds):
        cos = (x @ c.T) / np.outer(np.linalg.norm(x, axis=1), np.linalg.norm(c, axis=1))
        new = np.argmax(cos, axis=1)
        if assign is not None and np.array_equal(new, assign):
            break
        assign = new
        for j in range(k):
            members = x[assign == j]
            if len(members):
                s = members.sum(axis=0)
                c[j] = s / np.linalg.norm(s)
    cos = (x @ c.T) / np.outer(np.linalg.norm(x, axis=1), np.linalg.norm(c, axis=1))
    return {(r["categoryName"], r["id"]): (int(np.argmax(cos[i])), float(cos[i].max()), np.sort(cos[i])[-2:])
            for i, r in enumerate(rows)}


@pytest.mark.parametrize("k", [40, 5])
def test_kmeans_matches_brute_force(spark, data_dir, k):
    units = vj.normalize_vectors(spark, data_dir)
    want = brute_force_kmeans(units.collect(), k)
    got = kmeans.spherical_kmeans(units, k=k).collect()
    assert len(got) == len(want)
    for r in got:
        cluster, score, top2 = want[(r["categoryName"], r["id"])]
        if top2[-1] - top2[0] >= 1e-6:
            assert r["cluster"] == cluster
            assert abs(r["score"] - score) < 1e-6
