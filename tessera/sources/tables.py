"""Reading the tables a catalog deployment keeps side by side in one folder.

Each table is one Parquet data set named ``<name>.parquet`` under a data folder.
Readers return lazy DataFrames so that Catalyst can push filters and column
pruning into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CATALOG_DOCS = "catalog_docs"
DOC_WRITES = "doc_writes"
JSON_FEED = "json_feed"
VECTOR_DOCS = "vector_docs"
VECTOR_QUERIES = "vector_queries"
QUERY_REQUESTS = "query_requests"
JSON_UPLOADS = "json_uploads"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one named table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_stream_table(
    spark: SparkSession, folder: str, schema, glob: str = "*.parquet", max_files: int | None = None
) -> DataFrame:
    """Read the Parquet files of ``folder`` matching ``glob`` as a file stream.

    Files added to the folder later are picked up by later micro-batches, so a
    producer that lands one file per interval drives the stream.  ``max_files``
    bounds how many files one micro-batch takes.
    """
    reader = spark.readStream.schema(schema).option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def read_table_as_stream(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream one named table of a data folder."""
    schema = read_table(spark, data_dir, name).schema
    return read_stream_table(spark, data_dir, schema, f"{name}.parquet", max_files)
