"""Matching catalog products with the embeddings stored for them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.identity import ID, KEY
from tessera.operators.catalog import current_catalog, products_of
from tessera.operators.vectors import OK, current_vectors


def match_products(catalog_docs: DataFrame, vector_docs: DataFrame) -> DataFrame:
    """``product, match, status``: current products beside their current vector documents.

    Either side is null where the other has no document of its identity.
    """
    products = products_of(current_catalog(catalog_docs)).select(F.struct(*catalog_docs.columns).alias("product"))
    vectors = current_vectors(vector_docs).select(F.struct(*vector_docs.columns).alias("match"), "status")
    same = F.col(f"product.{KEY}").eqNullSafe(F.col(f"match.{KEY}")) & (F.col(f"product.{ID}") == F.col(f"match.{ID}"))
    return products.join(vectors, same, "full")


def text_changed() -> Column:
    """Whether the embedded text differs from the product's; null without a vector document."""
    same = [F.col(f"product.{c}").eqNullSafe(F.col(f"match.{c}")) for c in ("name", "description")]
    return F.when(F.col("match").isNotNull(), ~(same[0] & same[1]))


def needs_embedding() -> Column:
    return ~F.coalesce((F.col("status") == OK) & ~text_changed(), F.lit(False))


def sync_report(products: DataFrame) -> DataFrame:
    """One row per matched product: its key figures and the state of its vector."""
    return products.select(
        *(F.col(f"product.{c}").alias(c) for c in (KEY, ID, "currentPrice", "_etag", "_ts")),
        F.coalesce("status", F.lit("absent")).alias("vector_status"),
        text_changed().alias("text_changed"),
    )
