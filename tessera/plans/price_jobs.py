"""Price-history jobs over the current catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import prices
from tessera.plans.catalog_jobs import current_catalog_of
from tessera.plans.sql_fragments import PRODUCTS_REVIEWS_CTE


def price_history_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return prices.price_history_rows(current_catalog_of(spark, data_dir))


PRICE_ROWS_CTE = PRODUCTS_REVIEWS_CTE + """,
ph AS (
    SELECT categoryName, id, CAST(u.pos AS INTEGER) AS pos, u.e.date AS date, u.e.price AS price
    FROM products, LATERAL (SELECT unnest(priceHistory) AS e, generate_subscripts(priceHistory, 1) AS pos) u)"""

PRICE_HISTORY_ROWS_SQL = f"WITH {PRICE_ROWS_CTE} SELECT * FROM ph"


def price_history_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    return prices.price_history_extremes(current_catalog_of(spark, data_dir))


PRICE_HISTORY_EXTREMES_SQL = f"""WITH {PRICE_ROWS_CTE}
SELECT categoryName, id, count(*) AS entries, count(price) AS priced, min(price) AS min_price,
       max(price) AS max_price, min(date) AS first_date, max(date) AS last_date
FROM ph GROUP BY categoryName, id"""


def price_change_vs_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return prices.price_change_vs_history(current_catalog_of(spark, data_dir))


PRICE_CHANGE_VS_HISTORY_SQL = f"""WITH {PRICE_ROWS_CTE},
last AS (
    SELECT categoryName, id, max(date) AS last_date,
           arg_max(price, (date, price)) AS last_price
    FROM ph WHERE date IS NOT NULL AND price IS NOT NULL GROUP BY categoryName, id)
SELECT l.categoryName, l.id, l.last_date, l.last_price, p.currentPrice,
       CASE WHEN p.currentPrice IS NULL OR l.last_price = 0 THEN NULL
            ELSE (p.currentPrice - l.last_price) / l.last_price * 100 END AS change_pct
FROM last l JOIN products p ON p.categoryName IS NOT DISTINCT FROM l.categoryName AND p.id = l.id"""


def category_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return prices.category_price_trend(current_catalog_of(spark, data_dir))


CATEGORY_PRICE_TREND_SQL = f"""WITH {PRICE_ROWS_CTE}
SELECT categoryName, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS entries,
       count(DISTINCT id) AS products, avg(price) AS avg_price, max(price) AS max_price
FROM ph WHERE date IS NOT NULL AND price IS NOT NULL GROUP BY ALL"""
