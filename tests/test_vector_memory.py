"""Vector work stays on the JVM or reaches Python in small pieces. All vectors are made up."""

import tracemalloc

import numpy as np
import pandas as pd
import pytest
from tessera.operators.vectors import category_vector_centroids, normalize_vectors
from tessera.plans.vector_jobs import vector_docs
from tests.test_plans import plan_of

SCHEMA = "categoryName string, id string, vectors array<float>, _etag string, _ts long"


@pytest.mark.parametrize("job", [normalize_vectors, category_vector_centroids])
def test_unit_vectors_need_no_python(spark, job):
    docs = spark.createDataFrame([("a", "1", [3.0, 4.0], "e", 1), ("a", "2", [0.0, 0.0], "e", 1)], SCHEMA)
    found = job(docs, 2)
    assert "Python" not in plan_of(found)
    vector = "vectors" if job is normalize_vectors else "centroid"
    assert [np.float32(r[vector]).tolist() for r in found.collect()] == [np.float32([0.6, 0.8]).tolist()]


def test_vectors_reach_python_in_small_batches(spark, sf0001):
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    try:
        for given, used in (("10000", "1000"), ("77", "77")):
            spark.conf.set(setting, given)
            vector_docs(spark, sf0001)
            assert spark.conf.get(setting) == used
    finally:
        spark.conf.set(setting, before)
