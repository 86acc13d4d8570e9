"""Shuffle a corpus into training shards in two passes, with DataFrame functions only.

The first pass scatters rows by a seeded hash over buckets small enough to be
held in memory.  The second lays each bucket out as an array, permutes it with
Spark's seeded Fisher-Yates shuffle and writes it.  Buckets follow one another,
so a row's place in the whole order is its bucket's start plus its place in the
bucket; equal runs of that order are the shards, whose row counts differ by one
at most.

Each bucket is a partition of its own and is sorted before it is permuted, so
the seed alone decides the order, also when a task runs again.

Defined results for odd rows: null texts and ids are values like any others;
repeated rows all stay and meet in one bucket only when both id and text are
equal; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import new_table_path

SHARDS = 40
ROW_BYTES = 16
#: Buckets that would fit beside each other in the memory of one executor's core.
BUCKETS_IN_MEMORY = 48
LEAST_BUCKET_BYTES = 16 << 20


def row_size(text: Column) -> Column:
    """Bytes that a row counts for: its text in UTF-8 and a fixed part."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_BYTES


def fitting_bucket(spark: SparkSession) -> int:
    """Bytes of text in a bucket that a task of this session can hold several times over."""
    conf = spark.sparkContext.getConf()
    memory = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(conf.get("spark.executor.memory", "1g"))
    return max(LEAST_BUCKET_BYTES, memory // int(conf.get("spark.executor.cores", "1")) // BUCKETS_IN_MEMORY)


def shuffled(docs: DataFrame, shards: int = SHARDS, seed: int = 42, bucket_bytes: int | None = None) -> DataFrame:
    """``docs`` as struct column ``doc`` with its ``shard`` and gapless ``slot`` in it."""
    bucket_bytes = bucket_bytes or fitting_bucket(docs.sparkSession)
    total, rows = docs.agg(F.sum(row_size(docs["text"])), F.count("*")).first()
    buckets = max(1, -(-(total or 0) // bucket_bytes))
    scatter = F.xxhash64(F.lit(seed), docs["doc_id"], docs["text"])
    bucket = F.pmod(scatter, F.lit(buckets)).cast("int")
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    # One row of some 20 bytes for every ``bucket_bytes`` of text.
    starts = (
        docs.groupBy(bucket.alias("bucket")).count()
        .select("bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    )
    whole = F.struct(*(docs[c] for c in docs.columns)).alias("doc")
    mixed = (
        docs.select(bucket.alias("bucket"), F.struct(scatter.alias("order"), whole).alias("row"))
        .repartitionById(buckets, "bucket")
        .groupBy("bucket")
        .agg(F.shuffle(F.sort_array(F.collect_list("row")), seed).alias("rows"))
        .join(F.broadcast(starts), "bucket")
        .select("start", F.posexplode("rows").alias("place", "row"))
    )
    shard = F.expr(f"(start + place) * {shards} div {max(rows, 1)}")
    first = F.expr(f"(shard * {rows} + {shards - 1}) div {shards}")  # smallest place in the whole order that falls to the shard
    return mixed.withColumn("shard", shard).select(
        "row.doc", F.col("shard").cast("int"), (F.col("start") + F.col("place") - first).alias("slot")
    )


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS, seed: int = 42, bucket_bytes: int | None = None) -> DataFrame:
    """Write the shuffled rows under ``path``, one folder per shard, and return a reader of them.

    Inside a shard the rows lie in ``slot`` order.
    """
    rows = shuffled(docs, shards, seed, bucket_bytes)
    (
        rows.sortWithinPartitions("shard", "slot")
        .write.partitionBy("shard").option("compression", "zstd").parquet(path)
    )
    return docs.sparkSession.read.schema(rows.schema).parquet(path)


def shard_documents(docs: DataFrame) -> DataFrame:
    """Write ``docs`` as shards and describe every row as read back from them."""
    written = write_shards(docs, new_table_path(docs.sparkSession, "shards"))
    text = written["doc.text"]
    return written.select(
        "doc.doc_id",
        row_size(text).alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
