"""The document query surface over documents kept whole as VARIANT.

The variant form holds each document in one ``VARIANT`` column (``doc``).
It keeps a missing field apart from a JSON null, tolerates fields whose type
changes between documents and keeps keys case-sensitive.  Equality compares
JSON types too: the text ``"12"`` never equals the number 12.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions import json_types as jt
from tessera.functions.identity import ID, IDENTITY, KEY
from tessera.operators.catalog import PRODUCT_FIELDS
from tessera.operators.lww import latest_per_key
from tessera.operators.query import PRODUCT
from tessera.operators.topn import top_n_per_group
from tessera.sources.json_feed import parse_single

DOC = "doc"

_SPARK_TYPE = {str: "string", bool: "boolean", int: "bigint", float: "double"}


def field(doc: Column, name: str) -> Column:
    """A top-level field as VARIANT; SQL NULL when the key is missing, a VARIANT null when it is JSON null."""
    return jt.field(doc, name)


def is_missing(doc: Column, name: str) -> Column:
    return field(doc, name).isNull()


def filter_equals(df: DataFrame, values: Mapping[str, object], doc: str = DOC) -> DataFrame:
    """Keep documents whose fields equal every value, JSON type included; a null value matches nothing."""
    cond = F.lit(True)
    for name, value in values.items():
        if value is None:
            return df.where(F.lit(False))
        kind = type(value)
        if kind not in _SPARK_TYPE:
            raise TypeError(f"unsupported parameter type {kind.__name__} for {name}")
        t = F.schema_of_variant(field(F.col(doc), name))
        if kind is str:
            type_ok = jt.is_string(t)
        elif kind is bool:
            type_ok = t == "BOOLEAN"
        else:
            type_ok = jt.is_number(t)
        got = F.try_variant_get(F.col(doc), jt.path(name), _SPARK_TYPE[kind])
        cond = cond & F.coalesce(type_ok & (got == F.lit(value)), F.lit(False))
    return df.where(cond)


def project_fields(df: DataFrame, fields: Sequence[str], doc: str = DOC) -> DataFrame:
    """One VARIANT column per named field (SQL NULL when missing)."""
    return df.select(*[field(F.col(doc), f).alias(f) for f in fields])


def strip_system_properties(df: DataFrame, doc: str = DOC) -> DataFrame:
    """Remove top-level keys starting with ``_``; nested keys stay."""
    entries = F.col(doc).cast("map<string,variant>")
    kept = F.map_filter(entries, lambda k, v: ~k.startswith("_"))
    return df.withColumn(doc, F.to_variant_object(kept))


def to_json_documents(df: DataFrame, doc: str = DOC) -> DataFrame:
    """JSON text of every document."""
    return df.select(F.to_json(F.col(doc)).alias("doc"))


def _text(doc: Column, name: str) -> Column:
    """A field's value if it is text, else null."""
    value = field(doc, name)
    return F.when(jt.is_string(F.schema_of_variant(value)), F.try_variant_get(value, "$", "string"))


def feed_documents(feed: DataFrame) -> DataFrame:
    """``categoryName, id, doc``: the earliest feed line of every identity, kept as sent.

    Lines that are not one JSON object with a text category and a non-empty text id are left out.
    """
    doc = F.col(DOC)
    parsed = feed.withColumn(DOC, parse_single(F.col("body"))).where(F.schema_of_variant(doc).startswith("OBJECT"))
    named = parsed.withColumns({KEY: _text(doc, KEY), ID: _text(doc, ID)}).where((F.col(ID) != "") & F.col(KEY).isNotNull())
    return latest_per_key(named, IDENTITY, [F.col(c) for c in ("received_at", "source_file", "line_no")]).select(*IDENTITY, DOC)


def _returned(hits: DataFrame, rank: Column, keep: Callable[[Column], Column]) -> DataFrame:
    """Each hit as JSON with the top-level fields that ``keep`` accepts, and their names."""
    kept = F.map_filter(F.col(DOC).cast("map<string,variant>"), lambda k, v: keep(k))
    return hits.select(*IDENTITY, rank.cast("int").alias("rank"), kept.alias("_kept")).select(
        *IDENTITY, "rank",
        F.sort_array(F.map_keys("_kept")).alias("fields"),
        F.sort_array(F.map_keys(F.map_filter("_kept", lambda k, v: F.is_variant_null(v)))).alias("null_fields"),
        F.to_json(F.to_variant_object("_kept")).alias(DOC),
    )


def search_products(docs: DataFrame, category_name: str | None = None, limit: int = 5) -> DataFrame:
    """The ``limit`` most expensive products of a category, or of each one; prices that are no numbers come last."""
    if category_name is not None:
        docs = docs.where(F.col(KEY) == category_name)
    price = field(F.col(DOC), "currentPrice")
    number = F.when(jt.is_number(F.schema_of_variant(price)), F.try_variant_get(price, "$", "double"))
    products = docs.where(_text(F.col(DOC), "docType") == PRODUCT).withColumn("_price", number)
    ranked = top_n_per_group(products, [KEY], [F.col("_price").desc_nulls_last(), F.col(ID).asc()], limit)
    return _returned(ranked, F.col("rank"), lambda name: name.isin(PRODUCT_FIELDS))


def search_products_and_reviews(docs: DataFrame, category_name: str | None = None, product_id: str | None = None) -> DataFrame:
    """Documents of one category and product id, or all that have both, without ``_`` fields."""
    if category_name is not None:
        docs = docs.where(F.col(KEY) == category_name)
    product = _text(F.col(DOC), "productId")
    hits = docs.where(product.isNotNull() if product_id is None else product == product_id)
    return _returned(hits, F.lit(None), lambda name: ~name.startswith("_"))
