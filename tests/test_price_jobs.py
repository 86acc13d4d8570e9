"""Price-history jobs against their SQL statements at sf0.01."""

import pytest

from tessera.plans import price_jobs as pj
from tests.conftest import data_root
from tests.oracle import assert_matches_sql

CASES = [
    (pj.price_history_rows, pj.PRICE_HISTORY_ROWS_SQL),
    (pj.price_history_extremes, pj.PRICE_HISTORY_EXTREMES_SQL),
    (pj.price_change_vs_history, pj.PRICE_CHANGE_VS_HISTORY_SQL),
    (pj.category_price_trend, pj.CATEGORY_PRICE_TREND_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, job, sql):
    data_dir = f"{data_root()}/sf0.01"
    assert_matches_sql(job(spark, data_dir), data_dir, sql)
