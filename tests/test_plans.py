"""Physical plans: filters and columns reach the scan, top-N stays per task, catalog work stays on the JVM."""

import pytest

from tessera.plans import catalog_jobs, price_jobs, request_jobs
from tests.conftest import data_root


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_search_products_prunes_and_pushes_down(spark):
    plan = plan_of(catalog_jobs.search_products(spark, f"{data_root()}/sf0.01"))
    assert "TakeOrderedAndProject" in plan
    assert "EqualTo(categoryName,Electronics, Headphones)" in plan
    read = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "reviewText" not in read and "stars" not in read


def test_price_leaders_limit_before_the_shuffle(spark):
    plan = plan_of(catalog_jobs.category_price_leaders(spark, f"{data_root()}/sf0.01"))
    assert plan.count("WindowGroupLimit") >= 2
    assert "Partial" in plan


@pytest.mark.parametrize(
    "job",
    [
        catalog_jobs.current_catalog_of,
        catalog_jobs.product_review_bundles,
        catalog_jobs.category_summary,
        catalog_jobs.catalog_quality_report,
        price_jobs.category_price_trend,
        request_jobs.answer_product_review_requests,
    ],
)
def test_catalog_work_runs_without_python(spark, job):
    plan = plan_of(job(spark, f"{data_root()}/sf0.01"))
    for node in ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "FlatMapCoGroupsInPandas"):
        assert node not in plan


def test_bundles_need_no_join(spark):
    plan = plan_of(catalog_jobs.product_review_bundles(spark, f"{data_root()}/sf0.01"))
    assert "Join" not in plan
