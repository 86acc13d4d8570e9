"""Validating and typing raw JSON feed lines.

A feed line is one JSON object holding a product or review document.  Lines
are parsed once into VARIANT, so the JSON type of every known field can be
checked exactly (a price sent as text is rejected rather than coerced) and
keys stay case-sensitive.  All checks are built-in expressions and run inside
the scan stage, with no Python on the executors.

Validity, first failing reason wins:

* ``not_object``: blank, truncated, not JSON, or not a JSON object;
* ``bad_id``: ``id`` absent, null, empty or not a string;
* ``bad_type``: a known field holds a value of the wrong JSON type.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions import json_types as jt

STRING_FIELDS = ["docType", "categoryName", "productId", "name", "description", "reviewText", "_etag"]
INTEGRAL_FIELDS = ["inventory", "stars", "_ts"]
NUMBER_FIELDS = ["currentPrice"]
PRICE_HISTORY_TYPE = "array<struct<date:date,price:double>>"
ATTRIBUTES_TYPE = "struct<color:string,weightKg:double>"
ATTRIBUTES_STRUCT = T.StructType([T.StructField("color", T.StringType()), T.StructField("weightKg", T.DoubleType())])

DOCUMENT_COLUMNS = [
    ("id", "string"),
    ("docType", "string"),
    ("categoryName", "string"),
    ("productId", "string"),
    ("name", "string"),
    ("description", "string"),
    ("currentPrice", "double"),
    ("inventory", "bigint"),
    ("priceHistory", PRICE_HISTORY_TYPE),
    ("stars", "bigint"),
    ("reviewText", "string"),
    ("attributes", ATTRIBUTES_TYPE),
    ("_etag", "string"),
    ("_ts", "bigint"),
]

# Lines that repeat a key keep the last value, as JSON readers commonly do.
DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"


def _t(v: Column, name: str) -> Column:
    return F.schema_of_variant(jt.field(v, name))


def _date_text_ok(e: Column) -> Column:
    t = F.schema_of_variant(F.variant_get(e, "$.date", "variant"))
    text = F.variant_get(e, "$.date", "string")
    valid = (t == "STRING") & text.rlike(r"^\d{4}-\d{2}-\d{2}$") & F.try_to_date(text, "yyyy-MM-dd").isNotNull()
    return jt.is_null_or_absent(t) | F.coalesce(valid, F.lit(False))


def _price_history_ok(v: Column) -> Column:
    t = _t(v, "priceHistory")
    elements = F.variant_get(v, "$.priceHistory", "array<variant>")

    def element_ok(e: Column) -> Column:
        price_t = F.schema_of_variant(F.variant_get(e, "$.price", "variant"))
        return (
            F.schema_of_variant(e).startswith("OBJECT")
            & _date_text_ok(e)
            & (jt.is_null_or_absent(price_t) | jt.is_number(price_t))
        )

    is_array = t.startswith("ARRAY")
    return jt.is_null_or_absent(t) | (is_array & F.coalesce(F.forall(elements, element_ok), F.lit(False)))


def _attributes_ok(v: Column) -> Column:
    t = _t(v, "attributes")
    color_t = F.schema_of_variant(F.variant_get(v, "$.attributes.color", "variant"))
    weight_t = F.schema_of_variant(F.variant_get(v, "$.attributes.weightKg", "variant"))
    obj_ok = (
        t.startswith("OBJECT")
        & (jt.is_null_or_absent(color_t) | jt.is_string(color_t))
        & (jt.is_null_or_absent(weight_t) | jt.is_number(weight_t))
    )
    return jt.is_null_or_absent(t) | F.coalesce(obj_ok, F.lit(False))


def field_types_ok(v: Column) -> Column:
    """True when every known field present is null or of its JSON type."""
    checks = []
    for name in STRING_FIELDS:
        t = _t(v, name)
        checks.append(jt.is_null_or_absent(t) | jt.is_string(t))
    for name in INTEGRAL_FIELDS:
        t = _t(v, name)
        fits = F.try_variant_get(jt.field(v, name), "$", "bigint").isNotNull()
        checks.append(jt.is_null_or_absent(t) | (jt.is_integral(t) & fits))
    for name in NUMBER_FIELDS:
        t = _t(v, name)
        checks.append(jt.is_null_or_absent(t) | jt.is_number(t))
    checks.append(_price_history_ok(v))
    checks.append(_attributes_ok(v))
    ok = checks[0]
    for c in checks[1:]:
        ok = ok & F.coalesce(c, F.lit(False))
    return F.coalesce(ok, F.lit(False))


def parse_single(body: Column) -> Column:
    """A text that is one JSON value, as VARIANT; null when it is none or when more text follows.

    The parser stops after the first value.  Inside an array that ends with the
    text's own hash, anything after that value either breaks the array or moves
    the hash from its place.
    """
    mark = F.xxhash64(body).cast("string")
    pair = F.try_parse_json(F.concat(F.lit("["), body, F.lit(',"'), mark, F.lit('"]')))
    return F.when(F.try_variant_get(pair, "$[1]", "string") == mark, F.variant_get(pair, "$[0]", "variant"))


def first_fault(v: Column) -> Column:
    """Why a parsed body is no valid document, null if it is one."""
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    id_t = _t(v, "id")
    id_ok = F.coalesce(jt.is_string(id_t) & (F.length(F.variant_get(v, jt.path("id"), "string")) > 0), F.lit(False))
    return F.when(~is_object, "not_object").when(~id_ok, "bad_id").when(~field_types_ok(v), "bad_type")


def with_validation(feed: DataFrame, body: str = "body") -> DataFrame:
    """Add ``_v`` (the parsed body) and ``reason`` (null for a valid line)."""
    return feed.withColumn("_v", parse_single(F.col(body))).withColumn("reason", first_fault(F.col("_v")))


def typed_document(v: Column) -> list[Column]:
    """Typed catalog fields of a valid parsed body.

    ``try_variant_get`` keeps the extraction safe when Catalyst evaluates it
    ahead of the validity filter; on valid lines it returns the exact values.
    """
    return [F.try_variant_get(v, jt.path(name), dtype).alias(name) for name, dtype in DOCUMENT_COLUMNS]


class FeedSplit(NamedTuple):
    documents: DataFrame
    quarantine: DataFrame


def split_feed(feed: DataFrame) -> FeedSplit:
    """Typed documents of valid lines, and invalid lines with their first reason.

    Every line lands in exactly one of the two outputs.
    """
    checked = with_validation(feed)
    docs = checked.where(F.col("reason").isNull()).select(
        "source_file", "line_no", *typed_document(F.col("_v")), "received_at"
    )
    bad = checked.where(F.col("reason").isNotNull()).select("source_file", "line_no", "reason", "body")
    return FeedSplit(docs, bad)


def parse_json_feed(feed: DataFrame) -> DataFrame:
    """One typed catalog document per valid feed line."""
    return split_feed(feed).documents


def quarantine_json_feed(feed: DataFrame) -> DataFrame:
    """Every invalid feed line with the first reason it fails and its original text."""
    return split_feed(feed).quarantine


def feed_field_types(feed: DataFrame) -> DataFrame:
    """Top-level keys of object lines and the JSON types they arrive with."""
    parsed = feed.select(parse_single(F.col("body")).alias("_v")).where(
        F.coalesce(F.schema_of_variant(F.col("_v")).startswith("OBJECT"), F.lit(False))
    )
    entries = parsed.select(F.explode(F.col("_v").cast("map<string,variant>")).alias("field", "_value"))
    typed = entries.select("field", jt.json_type(F.schema_of_variant(F.col("_value"))).alias("json_type"))
    return typed.groupBy("field", "json_type").agg(F.count(F.lit(1)).alias("lines"))


def read_json_documents(spark, paths, schema=None, multi_line: bool = True, variant: bool = False) -> DataFrame:
    """Read JSON files as one row per document.

    ``multi_line`` reads files holding one JSON array (or object) each; set it
    to False for JSON Lines, which Spark splits across tasks (a multi-line
    file is read by one task, so large loads should arrive as many files or
    as JSON Lines).  Malformed input fails the read instead of producing
    silently-null rows.  With ``variant`` each document is one VARIANT column
    ``doc``, which keeps missing apart from null and tolerates fields whose
    type changes between documents.
    """
    reader = spark.read.option("multiLine", multi_line).option("mode", "FAILFAST")
    if variant:
        raw = reader.option("singleVariantColumn", "doc").json(paths)
        as_array = F.try_variant_get(F.col("doc"), "$", "array<variant>")
        return raw.select(F.explode(F.coalesce(as_array, F.array(F.col("doc")))).alias("doc"))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(paths)
