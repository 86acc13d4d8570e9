"""Catalog jobs over the exported product/review container.

Each job reads ``catalog_docs`` from a data folder, reduces it to the current
catalog by last writer wins and runs one catalog query.  The ``*_SQL``
constants state the same result in SQL over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import catalog as cat
from tessera.plans.sql_fragments import CURRENT_CATALOG_CTE, PRODUCTS_REVIEWS_CTE
from tessera.session import new_table_path, store
from tessera.sources.container import open_container
from tessera.sources.tables import CATALOG_DOCS, read_table

HOT_CATEGORY = "Electronics, Headphones"


def catalog_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CATALOG_DOCS)


def current_catalog_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current catalog as a lazy DataFrame over the export."""
    return cat.current_catalog(catalog_export(spark, data_dir))


def current_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current catalog as a new table and return it; the export is untouched."""
    path = new_table_path(spark, "current_catalog")
    current_catalog_of(spark, data_dir).write.parquet(path)
    return spark.read.parquet(path)


CURRENT_CATALOG_SQL = f"WITH {CURRENT_CATALOG_CTE} SELECT * FROM cur"


def _category(spark: SparkSession, data_dir: str, category_name: str, container_path: str | None) -> DataFrame:
    """Current documents of one category, from the export or from a container's bucket for it."""
    if container_path is None:
        return current_catalog_of(spark, data_dir).where(F.col("categoryName") == category_name)
    return cat.current_catalog(open_container(spark, container_path).scan_partition(category_name))


def search_products(
    spark: SparkSession,
    data_dir: str,
    category_name: str = HOT_CATEGORY,
    limit: int = 5,
    container_path: str | None = None,
) -> DataFrame:
    """Most expensive products of one category (default: the hot category, top 5).

    With a catalog container, only the files of the category's bucket are read.
    """
    return cat.search_products(_category(spark, data_dir, category_name, container_path), category_name, limit)


SEARCH_PRODUCTS_SQL = f"""WITH {PRODUCTS_REVIEWS_CTE},
ranked AS (
    SELECT CAST(row_number() OVER (ORDER BY currentPrice DESC NULLS LAST, id) AS INTEGER) AS rank, *
    FROM products WHERE categoryName = '{HOT_CATEGORY}')
SELECT rank, categoryName, name, description, currentPrice, inventory, priceHistory
FROM ranked WHERE rank <= 5"""


def search_products_and_reviews(
    spark: SparkSession,
    data_dir: str,
    category_name: str = HOT_CATEGORY,
    product_id: str | None = None,
    container_path: str | None = None,
) -> DataFrame:
    """A product and all its reviews; by default the hot category's top product."""
    current = _category(spark, data_dir, category_name, container_path)
    if product_id is None:
        first = cat.products_of(current).orderBy(*cat.price_order()).select("id").first()
        product_id = first["id"] if first else None
    return cat.search_products_and_reviews(current, category_name, product_id)


SEARCH_PRODUCTS_AND_REVIEWS_SQL = f"""WITH {PRODUCTS_REVIEWS_CTE},
target AS (
    SELECT id FROM products WHERE categoryName = '{HOT_CATEGORY}'
    ORDER BY currentPrice DESC NULLS LAST, id LIMIT 1)
SELECT id, docType, categoryName, productId, name, description, currentPrice, inventory,
       priceHistory, stars, reviewText
FROM cur WHERE categoryName = '{HOT_CATEGORY}' AND productId = (SELECT id FROM target)"""


def category_price_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.category_price_leaders(current_catalog_of(spark, data_dir))


CATEGORY_PRICE_LEADERS_SQL = f"""WITH {PRODUCTS_REVIEWS_CTE},
ranked AS (
    SELECT categoryName,
           CAST(row_number() OVER (PARTITION BY categoryName ORDER BY currentPrice DESC NULLS LAST, id) AS INTEGER) AS rank,
           id, name, currentPrice, inventory
    FROM products WHERE categoryName IS NOT NULL)
SELECT * FROM ranked WHERE rank <= 5"""


def product_review_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.product_review_bundles(current_catalog_of(spark, data_dir))


PRODUCT_REVIEW_BUNDLES_SQL = f"""WITH {PRODUCTS_REVIEWS_CTE}
SELECT p.categoryName, p.id, p.name, p.currentPrice,
       count(r.id) AS review_count,
       avg(CASE WHEN r.stars BETWEEN 1 AND 5 THEN r.stars END) AS mean_stars,
       coalesce(list({{'id': r.id, 'stars': r.stars}} ORDER BY r.id, r.stars NULLS FIRST)
                FILTER (WHERE r.id IS NOT NULL), []) AS reviews
FROM products p LEFT JOIN reviews r
  ON p.categoryName IS NOT DISTINCT FROM r.categoryName AND r.productId = p.id
GROUP BY p.categoryName, p.id, p.name, p.currentPrice"""


def orphan_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.orphan_reviews(current_catalog_of(spark, data_dir))


ORPHAN_REVIEWS_SQL = f"""WITH {PRODUCTS_REVIEWS_CTE}
SELECT r.categoryName, r.id, r.productId FROM reviews r
WHERE NOT EXISTS (SELECT 1 FROM products p
                  WHERE p.categoryName IS NOT DISTINCT FROM r.categoryName AND p.id = r.productId)"""


def product_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.product_rating_summary(current_catalog_of(spark, data_dir))


PRODUCT_RATING_SUMMARY_SQL = f"""WITH {PRODUCTS_REVIEWS_CTE}
SELECT categoryName, productId, count(*) AS reviews,
       count(*) FILTER (WHERE stars = 1) AS stars_1, count(*) FILTER (WHERE stars = 2) AS stars_2,
       count(*) FILTER (WHERE stars = 3) AS stars_3, count(*) FILTER (WHERE stars = 4) AS stars_4,
       count(*) FILTER (WHERE stars = 5) AS stars_5,
       count(*) FILTER (WHERE stars IS NULL OR stars NOT BETWEEN 1 AND 5) AS invalid_stars,
       avg(stars) FILTER (WHERE stars BETWEEN 1 AND 5) AS mean_stars
FROM reviews GROUP BY categoryName, productId"""


def top_rated_products_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.top_rated_products_by_category(current_catalog_of(spark, data_dir))


TOP_RATED_PRODUCTS_BY_CATEGORY_SQL = f"""WITH {PRODUCTS_REVIEWS_CTE},
b AS (
    SELECT p.categoryName, p.id, p.name, count(r.id) AS review_count,
           avg(r.stars) FILTER (WHERE r.stars BETWEEN 1 AND 5) AS mean_stars,
           count(*) FILTER (WHERE r.stars BETWEEN 1 AND 5) AS rated
    FROM products p LEFT JOIN reviews r
      ON p.categoryName IS NOT DISTINCT FROM r.categoryName AND r.productId = p.id
    WHERE p.categoryName IS NOT NULL
    GROUP BY p.categoryName, p.id, p.name),
ranked AS (
    SELECT categoryName,
           CAST(row_number() OVER (PARTITION BY categoryName
                ORDER BY mean_stars DESC NULLS LAST, review_count DESC, id) AS INTEGER) AS rank,
           id, name, mean_stars, review_count
    FROM b WHERE rated >= 5)
SELECT * FROM ranked WHERE rank <= 5"""


def category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.category_summary(current_catalog_of(spark, data_dir))


CATEGORY_SUMMARY_SQL = f"""WITH {PRODUCTS_REVIEWS_CTE},
reviewed AS (
    SELECT p.categoryName, count(DISTINCT p.id) AS reviewed_products
    FROM products p JOIN reviews r
      ON p.categoryName IS NOT DISTINCT FROM r.categoryName AND r.productId = p.id
    GROUP BY p.categoryName),
totals AS (
    SELECT categoryName,
           count(*) FILTER (WHERE docType = 'product') AS products,
           count(*) FILTER (WHERE docType = 'review') AS reviews,
           count(*) FILTER (WHERE docType IS NULL OR docType NOT IN ('product', 'review')) AS other_docs,
           coalesce(sum(inventory) FILTER (WHERE docType = 'product'), 0) AS inventory_units,
           min(currentPrice) FILTER (WHERE docType = 'product') AS min_price,
           max(currentPrice) FILTER (WHERE docType = 'product') AS max_price
    FROM cur GROUP BY categoryName)
SELECT t.*, coalesce(r.reviewed_products, 0) AS reviewed_products
FROM totals t LEFT JOIN reviewed r ON t.categoryName IS NOT DISTINCT FROM r.categoryName"""


def hot_partition_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.hot_partition_report(current_catalog_of(spark, data_dir))


HOT_PARTITION_REPORT_SQL = f"""WITH {CURRENT_CATALOG_CTE},
c AS (
    SELECT categoryName, count(*) AS docs,
           count(*) FILTER (WHERE docType = 'product') AS products,
           count(*) FILTER (WHERE docType = 'review') AS reviews
    FROM cur GROUP BY categoryName)
SELECT categoryName, docs, products, reviews,
       docs / sum(docs) OVER () AS share, docs / sum(docs) OVER () >= 0.05 AS hot
FROM c"""


def cross_category_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.cross_category_ids(current_catalog_of(spark, data_dir))


CROSS_CATEGORY_IDS_SQL = f"""WITH {CURRENT_CATALOG_CTE},
pairs AS (SELECT DISTINCT id, categoryName FROM cur)
SELECT id, count(*) AS categories, list(categoryName ORDER BY categoryName NULLS FIRST) AS category_list
FROM pairs GROUP BY id HAVING count(*) >= 2"""


def duplicate_identity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.duplicate_identity_report(catalog_export(spark, data_dir))


DUPLICATE_IDENTITY_REPORT_SQL = """WITH d AS (
    SELECT *, count(*) AS n FROM catalog_docs GROUP BY ALL),
g AS (
    SELECT categoryName, id, sum(n) AS rows, count(*) AS versions,
           list(_ts ORDER BY _ts DESC) FILTER (WHERE _ts IS NOT NULL) AS ts_desc
    FROM d GROUP BY categoryName, id)
SELECT categoryName, id, CAST(rows AS BIGINT) AS rows, versions, CAST(rows - versions AS BIGINT) AS copies,
       coalesce(len(ts_desc) >= 2 AND ts_desc[1] = ts_desc[2], false) AS ts_tied
FROM g WHERE rows >= 2"""


def category_key_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.category_key_variants(catalog_export(spark, data_dir))


CATEGORY_KEY_VARIANTS_SQL = """WITH raw AS (
    SELECT categoryName, count(*) AS n FROM catalog_docs WHERE categoryName IS NOT NULL GROUP BY 1)
SELECT lower(regexp_replace(categoryName, '^\\s+|\\s+$', '', 'g')) AS normalized,
       list(categoryName ORDER BY categoryName) AS variants, sum(n) AS rows
FROM raw GROUP BY 1 HAVING count(*) >= 2"""


def catalog_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.catalog_quality_report(current_catalog_of(spark, data_dir))


CATALOG_QUALITY_REPORT_SQL = f"""WITH {PRODUCTS_REVIEWS_CTE},
orphans AS (
    SELECT count(*) AS n FROM reviews r WHERE NOT EXISTS (
        SELECT 1 FROM products p WHERE p.categoryName IS NOT DISTINCT FROM r.categoryName AND p.id = r.productId))
SELECT 'null_doc_type' AS "check", count(*) FILTER (WHERE docType IS NULL) AS n FROM cur
UNION ALL SELECT 'unknown_doc_type', count(*) FILTER (WHERE docType NOT IN ('product', 'review')) FROM cur
UNION ALL SELECT 'null_category', count(*) FILTER (WHERE categoryName IS NULL) FROM cur
UNION ALL SELECT 'empty_category', count(*) FILTER (WHERE categoryName = '') FROM cur
UNION ALL SELECT 'untrimmed_category', count(*) FILTER (WHERE regexp_matches(categoryName, '^\\s|\\s$')) FROM cur
UNION ALL SELECT 'product_null_price', count(*) FILTER (WHERE currentPrice IS NULL) FROM products
UNION ALL SELECT 'product_nonpositive_price', count(*) FILTER (WHERE currentPrice <= 0) FROM products
UNION ALL SELECT 'product_negative_inventory', count(*) FILTER (WHERE inventory < 0) FROM products
UNION ALL SELECT 'review_null_stars', count(*) FILTER (WHERE stars IS NULL) FROM reviews
UNION ALL SELECT 'review_stars_out_of_range', count(*) FILTER (WHERE stars NOT BETWEEN 1 AND 5) FROM reviews
UNION ALL SELECT 'orphan_review', n FROM orphans
UNION ALL SELECT 'null_ts', count(*) FILTER (WHERE _ts IS NULL) FROM cur"""


def split_doc_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write product, review and rejected tables; return their row counts.

    The current catalog is stored first: versions that tie could otherwise be
    resolved differently for each table, and a document land in two or in none.
    """
    parts = cat.split_doc_types(store(current_catalog_of(spark, data_dir), "resolved_catalog"))
    root = new_table_path(spark, "split_doc_types")
    counts = []
    for name, frame in (("products", parts.products), ("reviews", parts.reviews), ("rejected", parts.rejected)):
        frame.write.parquet(f"{root}/{name}")
        written = spark.read.parquet(f"{root}/{name}")
        counts.append(written.agg(F.lit(name).alias("output"), F.count(F.lit(1)).alias("n")))
    return counts[0].unionByName(counts[1]).unionByName(counts[2])


SPLIT_DOC_TYPES_SQL = f"""WITH {CURRENT_CATALOG_CTE}
SELECT CASE WHEN docType = 'product' THEN 'products' WHEN docType = 'review' THEN 'reviews'
            ELSE 'rejected' END AS output, count(*) AS n
FROM cur GROUP BY 1"""
