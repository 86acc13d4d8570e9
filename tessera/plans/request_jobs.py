"""Jobs that answer or summarize the log of parameterized catalog calls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import requests as rq
from tessera.operators.catalog import products_of
from tessera.operators.replay import replay_search_requests as replay
from tessera.plans.catalog_jobs import catalog_export, current_catalog_of
from tessera.plans.sql_fragments import PRODUCTS_REVIEWS_CTE
from tessera.session import new_table_path, store
from tessera.sources.tables import DOC_WRITES, QUERY_REQUESTS, read_table


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, QUERY_REQUESTS)


def answer_search_products_requests(spark: SparkSession, data_dir: str, rejected_path: str | None = None) -> DataFrame:
    """Answers to every logged search_products call; rejected calls are written apart with their reason."""
    products = products_of(current_catalog_of(spark, data_dir)).select("categoryName", "id", "docType", "name", "currentPrice", "inventory")
    answers = rq.answer_search_products_requests(_requests(spark, data_dir), store(products, "current_products"))
    answers.rejected.write.parquet(rejected_path or new_table_path(spark, "rejected_search_requests"))
    return answers.rows


SP_REQUESTS_CTE = """
sp AS (
    SELECT DISTINCT ON (request_id) request_id, categoryName, coalesce(limitN, 5) AS lim
    FROM query_requests WHERE queryName = 'search_products'),
pr AS (
    SELECT DISTINCT ON (request_id) request_id, queryName, categoryName, productId
    FROM query_requests WHERE queryName = 'search_products_and_reviews')"""

ANSWER_SEARCH_PRODUCTS_REQUESTS_SQL = f"""WITH {PRODUCTS_REVIEWS_CTE}, {SP_REQUESTS_CTE},
ranked AS (
    SELECT categoryName, id, name, currentPrice, inventory,
           row_number() OVER (PARTITION BY categoryName ORDER BY currentPrice DESC NULLS LAST, id) AS rank
    FROM products WHERE categoryName IS NOT NULL)
SELECT sp.request_id, CAST(r.rank AS INTEGER) AS rank, r.categoryName, r.id, r.name, r.currentPrice, r.inventory
FROM sp JOIN ranked r ON r.categoryName = sp.categoryName AND r.rank <= sp.lim"""


def replay_search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every logged search_products call should have returned at the moment it was made."""
    return replay(_requests(spark, data_dir), catalog_export(spark, data_dir), read_table(spark, data_dir, DOC_WRITES))


REPLAY_SEARCH_REQUESTS_SQL = """WITH v AS (
    SELECT categoryName, id, docType, name, currentPrice, inventory, _etag, _ts, 0 AS src, CAST(NULL AS BIGINT) AS lsn
    FROM catalog_docs
    UNION ALL
    SELECT categoryName, id, docType, name, currentPrice, inventory, _etag, _ts, 1, lsn FROM doc_writes
    WHERE id IS NOT NULL),
r AS (
    SELECT DISTINCT ON (request_id) request_id, categoryName, coalesce(limitN, 5) AS lim, requestedAt
    FROM query_requests WHERE queryName = 'search_products'),
seen AS (
    SELECT r.request_id, r.lim, v.*, row_number() OVER (PARTITION BY r.request_id, v.id
        ORDER BY v._ts DESC, v._etag DESC NULLS LAST, v.src, v.lsn) AS version
    FROM r JOIN v ON v.categoryName = r.categoryName AND v._ts <= epoch(r.requestedAt)),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY currentPrice DESC NULLS LAST, id) AS rank
    FROM seen WHERE version = 1 AND docType = 'product')
SELECT request_id, CAST(rank AS INTEGER) AS rank, categoryName, id, name, currentPrice, inventory, _etag, _ts,
       CASE WHEN src = 0 THEN 'catalog' ELSE 'write' END AS source
FROM ranked WHERE rank <= lim"""


def answer_product_review_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return rq.answer_product_review_requests(_requests(spark, data_dir), current_catalog_of(spark, data_dir))


ANSWER_PRODUCT_REVIEW_REQUESTS_SQL = f"""WITH {PRODUCTS_REVIEWS_CTE}, {SP_REQUESTS_CTE}
SELECT pr.request_id, c.id, c.docType, c.categoryName, c.productId, c.currentPrice, c.stars
FROM pr JOIN cur c ON c.categoryName = pr.categoryName AND c.productId = pr.productId"""


def unanswered_search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return rq.unanswered_search_requests(_requests(spark, data_dir), current_catalog_of(spark, data_dir))


UNANSWERED_SEARCH_REQUESTS_SQL = f"""WITH {PRODUCTS_REVIEWS_CTE}, {SP_REQUESTS_CTE},
sp_all AS (
    SELECT DISTINCT ON (request_id) request_id, queryName, categoryName, productId, coalesce(limitN, 5) AS lim
    FROM query_requests WHERE queryName = 'search_products'),
sp_reason AS (
    SELECT request_id, queryName, categoryName, productId,
           CASE WHEN lim < 0 THEN 'negative_limit' WHEN lim = 0 THEN 'zero_limit'
                WHEN categoryName IS NULL THEN 'null_parameter'
                WHEN NOT EXISTS (SELECT 1 FROM products p WHERE p.categoryName = s.categoryName) THEN 'no_match'
           END AS reason
    FROM sp_all s),
pr_reason AS (
    SELECT request_id, queryName, categoryName, productId,
           CASE WHEN categoryName IS NULL OR productId IS NULL THEN 'null_parameter'
                WHEN NOT EXISTS (SELECT 1 FROM cur c WHERE c.categoryName = pr.categoryName
                                 AND c.productId = pr.productId) THEN 'no_match'
           END AS reason
    FROM pr)
SELECT * FROM sp_reason WHERE reason IS NOT NULL
UNION ALL SELECT * FROM pr_reason WHERE reason IS NOT NULL"""


def search_requests_by_category_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return rq.search_requests_by_category_day(_requests(spark, data_dir))


SEARCH_REQUESTS_BY_CATEGORY_DAY_SQL = """WITH r AS (SELECT DISTINCT ON (request_id) * FROM query_requests)
SELECT queryName, categoryName, CAST(requestedAt AT TIME ZONE 'UTC' AS DATE) AS day,
       count(*) AS requests, count(DISTINCT productId) AS products
FROM r GROUP BY ALL"""
