"""Request-log jobs against their SQL statements at sf0.01."""

import pytest

from tessera.plans import request_jobs as rj
from tests.conftest import data_root
from tests.oracle import assert_matches_sql

CASES = [
    (rj.answer_search_products_requests, rj.ANSWER_SEARCH_PRODUCTS_REQUESTS_SQL),
    (rj.answer_product_review_requests, rj.ANSWER_PRODUCT_REVIEW_REQUESTS_SQL),
    (rj.replay_search_requests, rj.REPLAY_SEARCH_REQUESTS_SQL),
    (rj.unanswered_search_requests, rj.UNANSWERED_SEARCH_REQUESTS_SQL),
    (rj.search_requests_by_category_day, rj.SEARCH_REQUESTS_BY_CATEGORY_DAY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, job, sql):
    data_dir = f"{data_root()}/sf0.01"
    assert_matches_sql(job(spark, data_dir), data_dir, sql)
