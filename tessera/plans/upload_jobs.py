"""Jobs over uploaded JSON files: reading their documents and inserting these into a container."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import insert
from tessera.plans.container_jobs import product_container
from tessera.session import new_table_path, ship_library
from tessera.sources.json_feed import first_fault, typed_document
from tessera.sources.json_uploads import describe_documents, read_items
from tessera.sources.tables import JSON_UPLOADS, read_table

PLACE = ("source_file", "pos")


def read_json_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every item of the uploaded files; documents with their top-level fields and JSON text."""
    ship_library(spark)
    return describe_documents(read_items(read_table(spark, data_dir, JSON_UPLOADS)))


def typed_items(items: DataFrame) -> DataFrame:
    """``read_items`` as typed catalog documents with their vectors; an item that is no valid one has no field at all."""
    checked = items.withColumn("fault", first_fault(F.col("value")))
    vectors = F.try_variant_get("value", "$.vectors", "array<float>").alias("vectors")
    valid = checked.where("fault is null").select(*PLACE, *typed_document(F.col("value")), vectors)
    return valid.unionByName(checked.where("fault is not null").select(*PLACE), allowMissingColumns=True)


def insert_documents(
    spark: SparkSession, data_dir: str, path: str | None = None, load_id: str | None = None, on_conflict: str = "skip"
) -> DataFrame:
    """Insert the uploaded documents into the catalog container keyed by ``productId``; the status of every item.

    ``path`` names an earlier run's folder, whose container then takes the load;
    otherwise a new container is filled from the catalog first.  Of documents with
    one identity, the first by file name and position is inserted.
    """
    ship_library(spark)
    container = product_container(spark, data_dir, path or new_table_path(spark, "uploaded_catalog"))
    load_id = load_id or uuid.uuid4().hex
    docs = typed_items(read_items(read_table(spark, data_dir, JSON_UPLOADS)))
    insert.insert_documents(container, docs, on_conflict, load_id=load_id, order=PLACE)
    return insert.load_rows(container, load_id).select(*PLACE, "productId", "id", "status")
