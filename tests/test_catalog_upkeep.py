"""Jobs that keep stored catalogs in order, and queries over documents kept as sent."""

import json
from datetime import datetime

import pytest
from tessera.plans import container_jobs, request_jobs, vector_jobs
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize(
    "job, sql",
    [
        (container_jobs.rekey_catalog_container, container_jobs.REKEY_CATALOG_CONTAINER_SQL),
        (container_jobs.repair_category_keys, container_jobs.REPAIR_CATEGORY_KEYS_SQL),
        (container_jobs.sync_vector_container, container_jobs.SYNC_VECTOR_CONTAINER_SQL),
        (vector_jobs.group_duplicate_listings, vector_jobs.GROUP_DUPLICATE_LISTINGS_SQL),
        (vector_jobs.semantic_product_search, vector_jobs.SEMANTIC_PRODUCT_SEARCH_SQL),
    ],
)
def test_job_matches_sql(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sf001, sql, places=5)


WRITE = "lsn long, writeRegion string, categoryName string, id string, docType string, productId string, name string, currentPrice double, inventory long, stars long, _etag string, _ts long, receivedAt timestamp"


def test_rejected_requests_are_written_with_their_reason(spark, sf001, tmp_path):
    request_jobs.answer_search_products_requests(spark, sf001, str(tmp_path / "rejected"))
    rejected = spark.read.parquet(str(tmp_path / "rejected"))
    requests = spark.read.parquet(f"{sf001}/query_requests.parquet")
    negative = requests.where("queryName = 'search_products' and limitN < 0").select("request_id").distinct()
    assert rejected.count() == negative.count()
    assert {r.reason for r in rejected.collect()} <= {"negative_limit"}
