"""Insert-only loads of typed documents and reading JSON document files."""

import json

import pytest
from pyspark.sql import functions as F

from tessera.operators.insert import insert_documents
from tessera.operators.lww import resolve_last_writer_wins
from tessera.sources.json_feed import read_json_documents

SCHEMA = "id string, categoryName string, docType string, stars bigint, _etag string, _ts bigint"
# Documents made up for the tests.
DOCS = [
    ("p1", "Computers, Laptops", "product", None, "e1", 10),
    ("r1", "Computers, Laptops", "review", 5, "e2", 11),
    ("p1", "007", "product", None, "e3", 12),
    ("p6", "", "product", None, "e4", 13),
]


def counts(report):
    return {r["status"]: r["n"] for r in report.collect()}


def test_last_writer_wins_keeps_whole_row(spark):
    rows = [("d", "k", 1, "z", "v1"), ("d", "k", 2, "a", "v2"), ("d", "k", 2, "b", "v3"), ("d", "k", None, "zz", "v4")]
    df = spark.createDataFrame(rows, "id string, categoryName string, _ts bigint, _etag string, payload string")
    won = resolve_last_writer_wins(df).collect()
    assert len(won) == 1 and won[0]["payload"] == "v3"


def test_read_json_documents(spark, tmp_path):
    # Documents made up for the test: an array file, with a field missing in one document.
    path = tmp_path / "docs.json"
    path.write_text(json.dumps([{"id": "a", "categoryName": "", "n": 1}, {"id": "b", "categoryName": "007"}]))
    typed = read_json_documents(spark, str(path), schema="id string, categoryName string, n bigint")
    assert sorted((r["id"], r["categoryName"], r["n"]) for r in typed.collect()) == [("a", "", 1), ("b", "007", None)]
    docs = read_json_documents(spark, str(path), variant=True)
    present = docs.select(F.variant_get("doc", "$.id", "string").alias("id"),
                          F.schema_of_variant(F.variant_get("doc", "$.n", "variant")).alias("t")).collect()
    assert sorted((r["id"], r["t"]) for r in present) == [("a", "BIGINT"), ("b", None)]
    lines = tmp_path / "docs.jsonl"
    lines.write_text('{"id": "c"}\n{"id": "d"}\n')
    assert read_json_documents(spark, str(lines), schema="id string", multi_line=False).count() == 2
