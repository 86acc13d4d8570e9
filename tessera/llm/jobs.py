"""The corpus operators applied to the tables of a data folder.

Every job takes a session and the folder that holds ``documents``, ``pages`` and
``benchmark``, and works on the whole table it names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import (
    centroids,
    decontamination,
    exact_dedup,
    language_id,
    near_dedup,
    packing,
    page_text,
    phrases,
    secrets,
    sharding,
    token_records,
    url_templates,
    web_archive,
)
from tessera.llm.session import prepare
from tessera.session import new_table_path
from tessera.sources.tables import read_table

TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
CAPTURE_DATE = "2026-01-01T00:00:00Z"
DIMENSIONS = 64
#: What is known of some sites; the longest rule that fits an address decides.
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, data_dir, "documents")


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, data_dir, "pages")


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle all documents into 40 shards of equal row counts; where each row lies."""
    return sharding.shard_documents(documents(spark, data_dir))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page as a WARC record in ZIP packages and describe the records as read back."""
    packages = web_archive.write_packages(pages(spark, data_dir), new_table_path(spark, "web_archive"), CAPTURE_DATE)
    return web_archive.read_packages(packages).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return page_text.extract_text(pages(spark, data_dir))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of equal texts of every document and which row of it stays."""
    return exact_dedup.find_copies(documents(spark, data_dir))


def tokenize_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write every document's token ids as binary records and describe them as read back.

    The tokenizer file is looked up in ``TOKENIZER_DIR`` unless a folder is given.
    """
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    index = token_records.write_records(
        documents(spark, data_dir), new_table_path(spark, "token_records"), tokenizer, END_ID
    )
    found = token_records.read_records(index, token_records.ids_checksum, "ids_crc32 long")
    return found.select("doc_id", "start", "n_tokens", "ids_crc32")


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training sequences for all documents, measured in UTF-8 bytes as byte-level models read them."""
    return packing.pack(documents(spark, data_dir), F.octet_length("text"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-duplicate texts of every document."""
    return near_dedup.near_copies(documents(spark, data_dir))


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every key and password in the documents."""
    return secrets.find_secrets(documents(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from those that are not held out."""
    return language_id.identify_languages(documents(spark, data_dir))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which benchmark items lie inside which documents."""
    return decontamination.find_items(documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to crawl each page's address, by rule or by what the rules say of similar addresses."""
    return url_templates.filter_urls(pages(spark, data_dir), URL_RULES)


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every text embedding, by exact whole-number k-means."""
    prepare(spark)
    return centroids.cluster_vectors(read_table(spark, data_dir, "embeddings"), DIMENSIONS)


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together."""
    return phrases.collocations(documents(spark, data_dir))
