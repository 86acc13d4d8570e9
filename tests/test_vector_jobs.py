"""Vector jobs against their SQL statements at sf0.01 and sf0.1."""

import pytest

from tessera.plans import vector_jobs as vj
from tests.conftest import data_root
from tests.oracle import assert_matches_sql

CASES = [
    (vj.validate_vectors, vj.VALIDATE_VECTORS_SQL),
    (vj.normalize_vectors, vj.NORMALIZE_VECTORS_SQL),
    (vj.vector_top_k, vj.VECTOR_TOP_K_SQL),
    (vj.batch_vector_top_k, vj.BATCH_VECTOR_TOP_K_SQL),
    (vj.similar_products, vj.SIMILAR_PRODUCTS_SQL),
    (vj.near_duplicate_vectors, vj.NEAR_DUPLICATE_VECTORS_SQL),
    (vj.category_vector_centroids, vj.CATEGORY_VECTOR_CENTROIDS_SQL),
    (vj.centroid_outlier_products, vj.CENTROID_OUTLIER_PRODUCTS_SQL),
    (vj.vector_catalog_drift, vj.VECTOR_CATALOG_DRIFT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, job, sql, folder):
    data_dir = f"{data_root()}/{folder}"
    assert_matches_sql(job(spark, data_dir), data_dir, sql, places=5)
