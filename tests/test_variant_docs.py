"""Document queries in the VARIANT form: missing versus null, typed equality, stripping."""

import json

from pyspark.sql import functions as F

from tessera.operators import variant_docs as vd

# Documents made up for the tests.
DOCS = [
    {"id": "p1", "categoryName": "Computers, Laptops", "docType": "product", "currentPrice": 900, "_ts": 1,
     "meta": {"_src": "web"}},
    {"id": "p2", "categoryName": "Computers, Laptops", "docType": "product", "currentPrice": None},
    {"id": "p3", "categoryName": "Computers, Laptops", "docType": "product"},
    {"id": "p4", "categoryName": "12", "docType": "product"},
    {"id": "p5", "categoryName": 12, "docType": "product"},
    {"id": "p6", "CategoryName": "Computers, Laptops", "docType": "product"},
]


def docs(spark):
    rows = [(json.dumps(d),) for d in DOCS]
    return spark.createDataFrame(rows, "body string").select(F.parse_json("body").alias("doc"))


def ids(df):
    return sorted(r[0] for r in df.select(F.variant_get("doc", "$.id", "string")).collect())


def test_typed_case_sensitive_equality(spark):
    df = docs(spark)
    assert ids(vd.filter_equals(df, {"categoryName": "Computers, Laptops"})) == ["p1", "p2", "p3"]
    assert ids(vd.filter_equals(df, {"categoryName": "12"})) == ["p4"]
    assert ids(vd.filter_equals(df, {"categoryName": 12})) == ["p5"]
    assert ids(vd.filter_equals(df, {"categoryName": None})) == []


def test_missing_differs_from_null(spark):
    df = docs(spark)
    got = {r["id"]: (r["missing"], r["is_null"]) for r in df.select(
        F.variant_get("doc", "$.id", "string").alias("id"),
        vd.is_missing(F.col("doc"), "currentPrice").alias("missing"),
        F.is_variant_null(vd.field(F.col("doc"), "currentPrice")).alias("is_null"),
    ).collect()}
    assert got["p1"] == (False, False)
    assert got["p2"] == (False, True)
    assert got["p3"][0] is True


def test_strip_keeps_nested_keys(spark):
    stripped = vd.to_json_documents(vd.strip_system_properties(docs(spark))).collect()
    first = json.loads(stripped[0]["doc"])
    assert "_ts" not in first and first["meta"] == {"_src": "web"}
    projected = vd.project_fields(docs(spark), ["id", "currentPrice"]).collect()
    assert projected[2]["currentPrice"] is None
