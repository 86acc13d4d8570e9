"""Jobs that store the current catalog: hash-bucketed containers, other keys, vectors, JSON export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.identity import KEY
from tessera.operators.export import read_json_lines, write_json_lines
from tessera.operators.rekey import PRODUCT_IDENTITY, misfiled_keys, ranked_by_main_key, ranked_by_product
from tessera.operators.vector_sync import match_products, needs_embedding, sync_report
from tessera.plans.catalog_jobs import catalog_export, current_catalog_of
from tessera.plans.index_jobs import VECTOR_POLICY
from tessera.plans.sql_fragments import CURRENT_CATALOG_CTE, PRODUCTS_REVIEWS_CTE
from tessera.plans.vector_jobs import CURRENT_VECTORS_CTE, vector_docs
from tessera.plans.write_jobs import MERGE_CTE, merge_doc_writes
from tessera.session import new_table_path, store
from tessera.sources.container import Container, ContainerSpec, create_container
from tessera.sources.json_feed import ATTRIBUTES_STRUCT

CATALOG_BUCKETS = 64


def partition_catalog_by_key(spark: SparkSession, data_dir: str, buckets: int = CATALOG_BUCKETS) -> DataFrame:
    """Write the current catalog into ``buckets`` hash buckets; report each key's bucket and size."""
    current = current_catalog_of(spark, data_dir)
    spec = ContainerSpec(partition_key="categoryName", buckets=buckets, schema_json=current.schema.json())
    container = create_container(spark, new_table_path(spark, "bucketed_catalog"), spec)
    container.write_load(current, "export")
    return container.bucket_counts()


def export_json_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current catalog as JSON-lines files and return the documents read back."""
    path = new_table_path(spark, "catalog_json")
    write_json_lines(current_catalog_of(spark, data_dir), path)
    return read_json_lines(spark, path)


def product_container(spark: SparkSession, data_dir: str, path: str) -> Container:
    """The container under ``path`` that is keyed by ``productId``, filled from the catalog when it is new."""
    current = current_catalog_of(spark, data_dir)
    uploaded = [T.StructField("attributes", ATTRIBUTES_STRUCT), T.StructField("vectors", T.ArrayType(T.FloatType()))]
    schema = T.StructType([*current.schema.fields, *uploaded])
    spec = ContainerSpec(partition_key="productId", buckets=CATALOG_BUCKETS, schema_json=schema.json())
    container = create_container(spark, f"{path}/container", spec)

    def load() -> None:
        ranked = store(ranked_by_product(current), "ranked_by_product")
        container.write_load(ranked.where("place = 1"), "rekeyed")
        ranked.where("place > 1").select(*current.columns).write.mode("overwrite").parquet(f"{path}/displaced")

    container.load_first("rekeyed", load)
    return container


def rekey_catalog_container(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Copy the current catalog into a new container partitioned by ``productId``.

    A hot category then spreads over its products, each still beside its
    reviews.  Documents that lose their new identity to another one go to
    ``displaced`` beside the container.  Returns the stored documents, each
    with the number of documents that met in its identity.
    """
    path = path or new_table_path(spark, "rekeyed_catalog")
    container = product_container(spark, data_dir, path)
    displaced = spark.read.parquet(f"{path}/displaced").groupBy(*PRODUCT_IDENTITY).agg(F.count("*").alias("others"))
    displaced = displaced.withColumnsRenamed({"productId": "_product", "id": "_id"})
    same = F.col("productId").eqNullSafe(F.col("_product")) & (F.col("id") == F.col("_id"))
    return container.scan().join(displaced, same, "left").select(
        *PRODUCT_IDENTITY, "categoryName", "docType", "_etag", "_ts", (F.coalesce("others", F.lit(0)) + 1).alias("merged")
    )


REKEY_CATALOG_CONTAINER_SQL = f"""WITH {CURRENT_CATALOG_CTE},
ranked AS (
    SELECT *, count(*) OVER (PARTITION BY productId, id) AS merged, row_number() OVER (PARTITION BY productId, id
        ORDER BY _ts DESC NULLS LAST, _etag DESC NULLS LAST, categoryName NULLS FIRST) AS place
    FROM cur)
SELECT productId, id, categoryName, docType, _etag, _ts, merged FROM ranked WHERE place = 1"""


def repair_category_keys(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """File documents whose category is spelled in several ways under its commonest spelling.

    The merged catalog is copied into a new container under ``path``, a new folder; documents
    that lose their new identity to another one go to ``displaced`` beside it.
    Returns the documents kept, each with its old category and the number of
    documents that met in its identity.
    """
    path = path or new_table_path(spark, "repaired_catalog")
    catalog = merge_doc_writes(spark, data_dir)
    # Stored, the list of misfiled values has a known size: Spark broadcasts it only while it is small.
    ranked = store(ranked_by_main_key(catalog, store(misfiled_keys(catalog), "misfiled_keys")), "repaired_documents")
    kept = ranked.where("place = 1")
    container = create_container(spark, f"{path}/container", ContainerSpec(schema_json=catalog.schema.json()))
    container.write_load(kept, "repaired")
    displaced = ranked.where("place > 1").withColumnsRenamed({KEY: "new_category"})
    displaced.drop("place", "merged").write.parquet(f"{path}/displaced")
    return kept.select(KEY, "id", "old_category", "docType", "productId", "_etag", "_ts", "merged")


REPAIR_CATEGORY_KEYS_SQL = f"""WITH {MERGE_CTE},
m AS (SELECT *, lower(regexp_replace(categoryName, '^\\s+|\\s+$', '', 'g')) AS spelled FROM merged WHERE _m = 1),
sizes AS (SELECT spelled, categoryName, count(*) AS n FROM m WHERE categoryName IS NOT NULL GROUP BY ALL),
mains AS (SELECT DISTINCT ON (spelled) spelled, categoryName AS main FROM sizes ORDER BY spelled, n DESC, categoryName),
placed AS (
    SELECT mains.main, m.*, count(*) OVER (PARTITION BY mains.main, id) AS met, row_number() OVER (
        PARTITION BY mains.main, id ORDER BY _ts DESC NULLS LAST, _etag DESC NULLS LAST, m.categoryName) AS place
    FROM m LEFT JOIN mains USING (spelled))
SELECT main AS categoryName, id, categoryName AS old_category, docType, productId, _etag, _ts, met AS merged
FROM placed WHERE place = 1"""


def sync_vector_container(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Bring the vector container in step with the catalog, in a new container.

    Beside it, ``to_embed`` lists the products that need an embedding and
    ``removed`` keeps the vector documents whose product is gone.  Returns one
    row per product with the state of its vector.
    """
    path = path or new_table_path(spark, "synced_vectors")
    catalog, vectors = catalog_export(spark, data_dir), vector_docs(spark, data_dir)
    matched = store(match_products(catalog, vectors), "matched_products")
    products = matched.where("product IS NOT NULL")
    schema = catalog.schema.add(vectors.schema["vectors"])
    spec = ContainerSpec(schema_json=schema.json(), vector_policy=dict(VECTOR_POLICY))
    container = create_container(spark, f"{path}/container", spec)
    container.write_load(products.select("product.*", "match.vectors"), "synced")
    embed = products.where(needs_embedding()).select("product.categoryName", "product.id", "product.name", "product.description")
    embed.write.mode("overwrite").parquet(f"{path}/to_embed")
    matched.where("product IS NULL").select("match.*").write.mode("overwrite").parquet(f"{path}/removed")
    return sync_report(products)


SYNC_VECTOR_CONTAINER_SQL = f"""WITH {PRODUCTS_REVIEWS_CTE}, {CURRENT_VECTORS_CTE}
SELECT p.categoryName, p.id, p.currentPrice, p._etag, p._ts, coalesce(v.status, 'absent') AS vector_status,
       CASE WHEN v.id IS NOT NULL
            THEN p.name IS DISTINCT FROM v.name OR p.description IS DISTINCT FROM v.description END AS text_changed
FROM products p LEFT JOIN vs v ON v.id = p.id AND v.categoryName IS NOT DISTINCT FROM p.categoryName"""
