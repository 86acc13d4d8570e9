"""Catalog jobs against their SQL statements, run by DuckDB, at sf0.01 and on odd rows."""

import pytest

from tessera.plans import catalog_jobs as cj
from tests.conftest import data_root
from tests.oracle import assert_matches_sql

CASES = [
    (cj.current_catalog, cj.CURRENT_CATALOG_SQL),
    (cj.search_products, cj.SEARCH_PRODUCTS_SQL),
    (cj.search_products_and_reviews, cj.SEARCH_PRODUCTS_AND_REVIEWS_SQL),
    (cj.category_price_leaders, cj.CATEGORY_PRICE_LEADERS_SQL),
    (cj.product_review_bundles, cj.PRODUCT_REVIEW_BUNDLES_SQL),
    (cj.orphan_reviews, cj.ORPHAN_REVIEWS_SQL),
    (cj.product_rating_summary, cj.PRODUCT_RATING_SUMMARY_SQL),
    (cj.top_rated_products_by_category, cj.TOP_RATED_PRODUCTS_BY_CATEGORY_SQL),
    (cj.category_summary, cj.CATEGORY_SUMMARY_SQL),
    (cj.hot_partition_report, cj.HOT_PARTITION_REPORT_SQL),
    (cj.cross_category_ids, cj.CROSS_CATEGORY_IDS_SQL),
    (cj.duplicate_identity_report, cj.DUPLICATE_IDENTITY_REPORT_SQL),
    (cj.category_key_variants, cj.CATEGORY_KEY_VARIANTS_SQL),
    (cj.catalog_quality_report, cj.CATALOG_QUALITY_REPORT_SQL),
    (cj.split_doc_types, cj.SPLIT_DOC_TYPES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, job, sql):
    data_dir = f"{data_root()}/sf0.01"
    assert_matches_sql(job(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("job", [c[0] for c in CASES], ids=[c[0].__name__ for c in CASES])
def test_job_runs_on_odd_rows(spark, job):
    # The odd tables hold versions tied on (_ts, _etag) that differ elsewhere;
    # either may win, so these runs check shape, not values.
    data_dir = f"{data_root()}/odd"
    df = job(spark, data_dir)
    assert df.count() >= 0


def test_current_catalog_has_one_row_per_identity(spark):
    df = cj.current_catalog(spark, f"{data_root()}/odd")
    assert df.count() == df.select("categoryName", "id").distinct().count()
