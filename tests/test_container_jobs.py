"""Containers: bucketing round trips, single-bucket reads, insert-only loads and JSON export."""

import json

import pytest
from pyspark.sql import functions as F

from tessera.operators.catalog import search_products, search_products_and_reviews
from tessera.plans import catalog_jobs, container_jobs
from tests.conftest import data_root

# Edge-case documents made up for the tests: awkward keys, ties and nulls.
EDGE_DOCS = [
    {"id": "p1", "docType": "product", "categoryName": "Computers, Laptops", "productId": "A", "currentPrice": 900.0,
     "priceHistory": [{"date": "2024-01-01", "price": 950.0}], "_ts": 10, "_etag": "e1"},
    {"id": "p2", "docType": "product", "categoryName": "Computers, Laptops", "productId": "B", "currentPrice": 1200.0,
     "priceHistory": []},
    {"id": "p3", "docType": "product", "categoryName": "Computers, Laptops", "productId": "C", "currentPrice": 1200.0},
    {"id": "p4", "docType": "product", "categoryName": "Computers, Laptops", "productId": "D", "currentPrice": None},
    {"id": "p5", "docType": "product", "categoryName": "Computers, Laptops", "productId": "E"},
    {"id": "r1", "docType": "review", "categoryName": "Computers, Laptops", "productId": "A", "stars": 5},
    {"id": "r2", "docType": "review", "categoryName": "Computers, Laptops", "productId": "Z", "stars": 1},
    {"id": "p1", "docType": "product", "categoryName": "007", "productId": "A", "currentPrice": 5000.0},
    {"id": "p6", "docType": "product", "categoryName": "", "productId": "F", "currentPrice": 1.0},
    {"id": "p7", "docType": "product", "categoryName": None, "productId": "G", "currentPrice": 2.0},
]
EDGE_SCHEMA = (
    "id string, docType string, categoryName string, productId string, currentPrice double, "
    "priceHistory array<struct<date:date,price:double>>, stars bigint, _ts bigint, _etag string"
)


@pytest.fixture(scope="module")
def edge_docs(spark):
    import datetime

    rows = []
    for d in EDGE_DOCS:
        hist = d.get("priceHistory")
        if hist:
            hist = [{"date": datetime.date.fromisoformat(h["date"]), "price": h["price"]} for h in hist]
        rows.append({**{k: None for k in ["currentPrice", "priceHistory", "stars", "_ts", "_etag"]}, **d,
                     "priceHistory": hist})
    return spark.createDataFrame(rows, EDGE_SCHEMA)


def ids(df):
    return [r["name"] for r in df.collect()]


def test_edge_search_products(spark, edge_docs):
    laptops = "Computers, Laptops"
    ranked = search_products(edge_docs.withColumn("name", F.col("id")), laptops, 5).collect()
    assert [r["name"] for r in ranked] == ["p2", "p3", "p1", "p4", "p5"]
    assert [r["rank"] for r in ranked] == [1, 2, 3, 4, 5]
    named = edge_docs.withColumn("name", F.col("id"))
    assert ids(search_products(named, laptops, 1)) == ["p2"]
    assert ids(search_products(named, laptops, 0)) == []
    assert ids(search_products(named, "computers, laptops", 5)) == []
    assert ids(search_products(named, "x' OR '1'='1", 5)) == []
    assert ids(search_products(named, "007", 5)) == ["p1"]
    assert ids(search_products(named, "", 5)) == ["p6"]
    assert ids(search_products(named, None, 5)) == []
    with pytest.raises(ValueError):
        search_products(named, laptops, -1)


def test_edge_search_products_and_reviews(spark, edge_docs):
    laptops = "Computers, Laptops"

    def got(pid):
        return sorted(r["id"] for r in search_products_and_reviews(edge_docs, laptops, pid).collect())

    assert got("A") == ["p1", "r1"]
    assert got("B") == ["p2"]
    assert got("Z") == ["r2"]
    assert not [c for c in search_products_and_reviews(edge_docs, laptops, "A").columns if c.startswith("_")]


def test_partition_catalog_by_key(spark):
    data_dir = f"{data_root()}/sf0.01"
    got = container_jobs.partition_catalog_by_key(spark, data_dir)
    current = catalog_jobs.current_catalog_of(spark, data_dir)
    want = current.groupBy("categoryName").count()
    assert got.count() == want.count()
    joined = got.join(want, got["categoryName"].eqNullSafe(want["categoryName"]))
    assert joined.where(F.col("n") != F.col("count")).count() == 0
    assert got.where((F.col("bucket") < 0) | (F.col("bucket") > 63)).count() == 0


def test_export_json_documents_round_trip(spark):
    data_dir = f"{data_root()}/sf0.01"
    docs = container_jobs.export_json_documents(spark, data_dir)
    current = catalog_jobs.current_catalog_of(spark, data_dir)
    assert docs.count() == current.count()
    parsed = docs.select(F.from_json("doc", current.schema).alias("d")).select("d.*")
    assert parsed.exceptAll(current).count() == 0 and current.exceptAll(parsed).count() == 0
    sample = docs.first()["doc"]
    assert all(v is not None for v in json.loads(sample).values())
