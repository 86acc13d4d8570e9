"""Jobs over the vector container: validation, exact search and embedding analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import vector_search as vs
from tessera.operators import vectors as vec
from tessera.plans.catalog_jobs import catalog_export
from tessera.plans.sql_fragments import CURRENT_CATALOG_CTE, PRODUCTS_REVIEWS_CTE
from tessera.session import use_small_batches
from tessera.sources.tables import VECTOR_DOCS, VECTOR_QUERIES, read_table


def vector_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    use_small_batches(spark)
    return read_table(spark, data_dir, VECTOR_DOCS)


def vector_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, VECTOR_QUERIES)


# Current vector documents with their status and norm, in SQL.
CURRENT_VECTORS_CTE = r"""
cv AS (
    SELECT * EXCLUDE (_rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY categoryName, id
            ORDER BY _ts DESC NULLS LAST, _etag DESC NULLS LAST) AS _rn
        FROM vector_docs) WHERE _rn = 1),
vs AS (
    SELECT *,
        CASE WHEN vectors IS NULL THEN 'missing'
             WHEN len(vectors) <> 1536 THEN 'wrong_dimensions'
             WHEN list_bool_or(list_transform(vectors, lambda x: x IS NULL OR isnan(x) OR isinf(x))) THEN 'non_finite'
             WHEN list_bool_and(list_transform(vectors, lambda x: x = 0)) THEN 'zero_norm'
             ELSE 'ok' END AS status
    FROM cv),
vn AS (
    SELECT *, CASE WHEN status IN ('ok', 'zero_norm')
                   THEN sqrt(list_sum(list_transform(vectors, lambda x: CAST(x AS DOUBLE) * CAST(x AS DOUBLE)))) END AS norm
    FROM vs),
ok AS (SELECT * FROM vn WHERE status = 'ok')"""


def validate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return vec.validate_vectors(vector_docs(spark, data_dir))


VALIDATE_VECTORS_SQL = f"WITH {CURRENT_VECTORS_CTE} SELECT categoryName, id, status, norm FROM vn"


def normalize_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return vec.normalize_vectors(vector_docs(spark, data_dir))


UNIT_CTE = CURRENT_VECTORS_CTE + """,
unit AS (
    SELECT categoryName, id,
           list_transform(vectors, lambda x: CAST(CAST(x AS DOUBLE) / norm AS FLOAT)) AS vectors
    FROM ok)"""

NORMALIZE_VECTORS_SQL = f"WITH {UNIT_CTE} SELECT * FROM unit"


def vector_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbours of the first logged vector query (smallest query_id)."""
    first = vector_queries(spark, data_dir).orderBy("query_id").limit(1).collect()
    if not first:
        return vec.vector_top_k(vec.valid_vectors(vector_docs(spark, data_dir)), None)
    q = first[0]
    return vec.vector_top_k(vec.valid_vectors(vector_docs(spark, data_dir)), q["vectors"], q["k"], q["categoryName"])


QUERY_SCORES_CTE = CURRENT_VECTORS_CTE + """,
q AS (
    SELECT query_id, categoryName AS qcat, coalesce(k, 10) AS k, vectors AS qv,
           sqrt(list_sum(list_transform(vectors, lambda x: CAST(x AS DOUBLE) * CAST(x AS DOUBLE)))) AS qn
    FROM vector_queries
    WHERE len(vectors) = 1536
      AND NOT list_bool_or(list_transform(vectors, lambda x: x IS NULL OR isnan(x) OR isinf(x)))
      AND NOT list_bool_and(list_transform(vectors, lambda x: x = 0))),
scored AS (
    SELECT q.query_id, q.k, ok.categoryName, ok.id,
           list_dot_product(CAST(ok.vectors AS DOUBLE[]), CAST(q.qv AS DOUBLE[])) / (ok.norm * q.qn) AS score
    FROM q JOIN ok ON q.qcat IS NULL OR ok.categoryName = q.qcat),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, id, categoryName NULLS FIRST) AS rank
    FROM scored)"""

VECTOR_TOP_K_SQL = f"""WITH {QUERY_SCORES_CTE}
SELECT CAST(rank AS INTEGER) AS rank, categoryName, id, score FROM ranked
WHERE query_id = (SELECT min(query_id) FROM vector_queries) AND rank <= k"""


def batch_vector_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    return vs.batch_vector_top_k(vector_docs(spark, data_dir), vector_queries(spark, data_dir))


BATCH_VECTOR_TOP_K_SQL = f"""WITH {QUERY_SCORES_CTE}
SELECT query_id, CAST(rank AS INTEGER) AS rank, categoryName, id, score FROM ranked WHERE rank <= k"""


def similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return vs.similar_products(vector_docs(spark, data_dir))


SIMILAR_PRODUCTS_SQL = f"""WITH {CURRENT_VECTORS_CTE},
pairs AS (
    SELECT a.categoryName, a.id, b.id AS neighbor_id,
           list_dot_product(CAST(a.vectors AS DOUBLE[]), CAST(b.vectors AS DOUBLE[])) / (a.norm * b.norm) AS score
    FROM ok a JOIN ok b ON a.categoryName = b.categoryName AND a.id <> b.id
    WHERE a.categoryName IS NOT NULL),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY categoryName, id ORDER BY score DESC, neighbor_id) AS rank FROM pairs)
SELECT categoryName, id, CAST(rank AS INTEGER) AS rank, neighbor_id, score FROM ranked WHERE rank <= 5"""


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return vs.near_duplicate_vectors(vector_docs(spark, data_dir))


NEAR_DUPLICATE_VECTORS_SQL = f"""WITH {CURRENT_VECTORS_CTE}
SELECT a.id AS id_a, a.categoryName AS category_a, b.id AS id_b, b.categoryName AS category_b,
       list_dot_product(CAST(a.vectors AS DOUBLE[]), CAST(b.vectors AS DOUBLE[])) / (a.norm * b.norm) AS score
FROM ok a JOIN ok b
  ON a.id < b.id OR (a.id = b.id AND coalesce(a.categoryName < b.categoryName, a.categoryName IS NULL AND b.categoryName IS NOT NULL))
WHERE list_dot_product(CAST(a.vectors AS DOUBLE[]), CAST(b.vectors AS DOUBLE[])) / (a.norm * b.norm) >= 0.99"""


def category_vector_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    return vec.category_vector_centroids(vector_docs(spark, data_dir))


CENTROIDS_CTE = UNIT_CTE + """,
elems AS (
    SELECT categoryName, id, generate_subscripts(vectors, 1) AS pos, unnest(vectors) AS x FROM unit),
means AS (
    SELECT categoryName, pos, avg(CAST(x AS DOUBLE)) AS m FROM elems GROUP BY categoryName, pos),
cent AS (
    SELECT categoryName, list(CAST(m AS FLOAT) ORDER BY pos) AS centroid FROM means GROUP BY categoryName),
members AS (
    SELECT u.categoryName, u.id, c.centroid,
           list_dot_product(CAST(u.vectors AS DOUBLE[]), CAST(c.centroid AS DOUBLE[]))
             / (sqrt(list_sum(list_transform(u.vectors, lambda x: CAST(x AS DOUBLE) * CAST(x AS DOUBLE))))
                * nullif(sqrt(list_sum(list_transform(c.centroid, lambda x: CAST(x AS DOUBLE) * CAST(x AS DOUBLE)))), 0)) AS cos
    FROM unit u JOIN cent c ON u.categoryName IS NOT DISTINCT FROM c.categoryName)"""

CATEGORY_VECTOR_CENTROIDS_SQL = f"""WITH {CENTROIDS_CTE}
SELECT categoryName, count(*) AS n, any_value(centroid) AS centroid, avg(cos) AS mean_cosine
FROM members GROUP BY categoryName"""


def centroid_outlier_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return vec.centroid_outlier_products(vector_docs(spark, data_dir))


CENTROID_OUTLIER_PRODUCTS_SQL = f"""WITH {CENTROIDS_CTE},
big AS (SELECT categoryName FROM members WHERE categoryName IS NOT NULL GROUP BY 1 HAVING count(*) >= 10),
ranked AS (
    SELECT m.categoryName, m.id, m.cos AS score,
           row_number() OVER (PARTITION BY m.categoryName ORDER BY m.cos, m.id) AS rank
    FROM members m JOIN big USING (categoryName))
SELECT categoryName, CAST(rank AS INTEGER) AS rank, id, score FROM ranked WHERE rank <= 5"""


def vector_catalog_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return vec.vector_catalog_drift(vector_docs(spark, data_dir), catalog_export(spark, data_dir))


VECTOR_CATALOG_DRIFT_SQL = f"""WITH {CURRENT_CATALOG_CTE}, {CURRENT_VECTORS_CTE},
p AS (SELECT * FROM cur WHERE docType = 'product')
SELECT v.categoryName, v.id,
       CASE WHEN p.id IS NULL THEN 'missing_in_catalog'
            WHEN p.currentPrice IS DISTINCT FROM v.currentPrice THEN 'price_differs'
            WHEN p.name IS DISTINCT FROM v.name THEN 'name_differs' ELSE 'same' END AS status,
       p.currentPrice AS catalog_price, v.currentPrice AS vector_price
FROM cv v LEFT JOIN p ON p.categoryName IS NOT DISTINCT FROM v.categoryName AND p.id = v.id"""


def group_duplicate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sets of listings whose embeddings are nearly identical."""
    return vs.group_duplicate_listings(vs.duplicate_links(vector_docs(spark, data_dir)))


GROUP_DUPLICATE_LISTINGS_SQL = f"""WITH RECURSIVE pairs AS ({NEAR_DUPLICATE_VECTORS_SQL}),
links AS (
    SELECT id_a AS id, category_a AS cat, id_b AS to_id, category_b AS to_cat FROM pairs
    UNION SELECT id_b, category_b, id_a, category_a FROM pairs),
reached AS (
    SELECT id, cat, id AS to_id, cat AS to_cat FROM links
    UNION
    SELECT r.id, r.cat, l.to_id, l.to_cat
    FROM reached r JOIN links l ON r.to_id = l.id AND r.to_cat IS NOT DISTINCT FROM l.cat)
SELECT cat AS categoryName, id, to_id AS group_id, to_cat AS group_category, group_size
FROM (
    SELECT *, row_number() OVER (PARTITION BY id, cat ORDER BY to_id, to_cat NULLS FIRST) AS place,
           count(*) OVER (PARTITION BY id, cat) AS group_size
    FROM reached)
WHERE place = 1"""


def semantic_product_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged vector query answered with products that can be bought now."""
    return vs.semantic_product_search(
        vector_docs(spark, data_dir), vector_queries(spark, data_dir), catalog_export(spark, data_dir)
    )


SEMANTIC_PRODUCT_SEARCH_SQL = f"""WITH {PRODUCTS_REVIEWS_CTE}, {QUERY_SCORES_CTE},
stocked AS (
    SELECT s.query_id, s.k, s.categoryName, s.id, s.score, p.name, p.currentPrice, p.inventory,
           row_number() OVER (PARTITION BY query_id ORDER BY score DESC, s.id, s.categoryName NULLS FIRST) AS rank
    FROM scored s JOIN products p ON p.id = s.id AND p.categoryName IS NOT DISTINCT FROM s.categoryName
    WHERE p.inventory > 0),
rated AS (
    SELECT categoryName, productId, count(*) AS n, avg(stars) FILTER (stars BETWEEN 1 AND 5) AS mean_stars
    FROM reviews GROUP BY ALL)
SELECT query_id, CAST(rank AS INTEGER) AS rank, s.categoryName, s.id, score, name, currentPrice, inventory,
       coalesce(n, 0) AS review_count, mean_stars
FROM stocked s LEFT JOIN rated r ON r.productId = s.id AND r.categoryName IS NOT DISTINCT FROM s.categoryName
WHERE rank <= k"""
