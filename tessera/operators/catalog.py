"""Catalog queries over a mixed product/review container.

Products and reviews share one container keyed by ``categoryName``; a review
points at its product through ``productId``.  Every query here takes the
current catalog (one version per document, see ``current_catalog``) as a
DataFrame and returns a lazy DataFrame.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.identity import ID, IDENTITY, KEY
from tessera.operators.lww import resolve_last_writer_wins
from tessera.operators.query import PRODUCT, REVIEW, filter_equals, project_fields, strip_system_properties
from tessera.operators.topn import check_limit, top_n, top_n_per_group

PRODUCT_FIELDS = ["categoryName", "name", "description", "currentPrice", "inventory", "priceHistory"]


def price_order():
    """Most expensive first, nulls last, then id ascending."""
    return [F.col("currentPrice").desc_nulls_last(), F.col(ID).asc()]


def current_catalog(docs: DataFrame) -> DataFrame:
    """One row per identity: the version with the greatest ``(_ts, _etag)``, whole."""
    return resolve_last_writer_wins(docs)


def products_of(docs: DataFrame) -> DataFrame:
    return docs.where(F.col("docType") == F.lit(PRODUCT))


def reviews_of(docs: DataFrame) -> DataFrame:
    return docs.where(F.col("docType") == F.lit(REVIEW))


def search_products(catalog: DataFrame, category_name: str | None, limit: int = 5) -> DataFrame:
    """Top ``limit`` products of one category by current price, with six fields.

    The category filter sits on the partition key of the last-writer-wins
    window, so Catalyst pushes it under the window into the Parquet scan.
    """
    limit = check_limit(limit)
    hits = products_of(filter_equals(catalog, {KEY: category_name}))
    ranked = top_n(hits, price_order(), limit)
    return project_fields(ranked, ["rank", *PRODUCT_FIELDS])


def search_products_and_reviews(catalog: DataFrame, category_name: str | None, product_id: str | None) -> DataFrame:
    """Every document of one category sharing one product id, without ``_`` fields.

    There is no docType filter and no join: the product, its reviews and
    reviews whose product is missing all come back.
    """
    hits = filter_equals(catalog, {KEY: category_name, "productId": product_id})
    return strip_system_properties(hits)


def category_price_leaders(catalog: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` most expensive products of every non-null category."""
    products = products_of(catalog).where(F.col(KEY).isNotNull())
    ranked = top_n_per_group(products, [KEY], price_order(), n)
    return ranked.select(KEY, "rank", ID, "name", "currentPrice", "inventory")


def _valid_stars():
    return F.col("stars").between(1, 5)


PRODUCT_KEY = "_pk"


def keyed_by_product(catalog: DataFrame) -> DataFrame:
    """Products and reviews keyed by the product they describe, ``(categoryName, _pk)``.

    A product's key is its id and a review's is its ``productId``, so a
    product and its reviews share one key within the partition key.  Grouping
    on that key gathers them without a join.
    """
    doc_type = F.col("docType")
    pk = F.when(doc_type == F.lit(PRODUCT), F.col(ID)).when(doc_type == F.lit(REVIEW), F.col("productId"))
    return catalog.where(doc_type.isin(PRODUCT, REVIEW)).withColumn(PRODUCT_KEY, pk)


def product_review_bundles(catalog: DataFrame, keep_rated: bool = False) -> DataFrame:
    """Each product with its reviews gathered into one nested row.

    One aggregation on ``(categoryName, product key)`` collects the product
    and its reviews together (a review belongs to a product of the same
    partition key whose id equals its ``productId``); the key includes the
    product id, so a hot category spreads over all tasks.
    """
    is_product = F.col("docType") == F.lit(PRODUCT)
    is_review = F.col("docType") == F.lit(REVIEW)
    review = F.struct(F.col(ID).alias("id"), F.col("stars").alias("stars"))
    grouped = keyed_by_product(catalog).where(F.col(PRODUCT_KEY).isNotNull()).groupBy(KEY, PRODUCT_KEY).agg(
        F.max(F.when(is_product, F.struct(F.col("name").alias("name"), F.col("currentPrice").alias("price")))).alias(
            "_product"
        ),
        F.count(F.when(is_review, F.lit(1))).alias("review_count"),
        F.avg(F.when(is_review & _valid_stars(), F.col("stars"))).alias("mean_stars"),
        F.count(F.when(is_review & _valid_stars(), F.lit(1))).alias("rated_reviews"),
        F.sort_array(F.collect_list(F.when(is_review, review))).alias("reviews"),
    )
    cols = [
        F.col(KEY),
        F.col(PRODUCT_KEY).alias(ID),
        F.col("_product.name").alias("name"),
        F.col("_product.price").alias("currentPrice"),
        "review_count",
        "mean_stars",
        "reviews",
    ]
    if keep_rated:
        cols.append("rated_reviews")
    return grouped.where(F.col("_product").isNotNull()).select(*cols)


def _has_product() -> F.Column:
    """Whether a document's ``(categoryName, product key)`` group holds a product, as 1 or 0.

    Documents without a product key belong to no group: each is looked at alone,
    however many of them a category has.
    """
    alone = F.when(F.col(PRODUCT_KEY).isNull(), F.col(ID))
    is_product = F.coalesce(F.col("docType") == F.lit(PRODUCT), F.lit(False))
    return F.max(is_product.cast("int")).over(Window.partitionBy(KEY, PRODUCT_KEY, alone))


def orphan_reviews(catalog: DataFrame) -> DataFrame:
    """Reviews whose product is not a product document of the same partition key.

    A window over ``(categoryName, product key)`` tells each review whether
    its group holds a product; no join is needed.
    """
    keyed = keyed_by_product(catalog).withColumn("_has", _has_product())
    orphans = keyed.where((F.col("docType") == F.lit(REVIEW)) & (F.col("_has") == 0))
    return orphans.select(KEY, ID, "productId")


def product_rating_summary(catalog: DataFrame) -> DataFrame:
    """Star distribution per reviewed product, orphans included."""
    stars = F.col("stars")
    return reviews_of(catalog).groupBy(KEY, "productId").agg(
        F.count(F.lit(1)).alias("reviews"),
        *[F.count(F.when(stars == s, F.lit(1))).alias(f"stars_{s}") for s in range(1, 6)],
        F.count(F.when(stars.isNull() | ~_valid_stars(), F.lit(1))).alias("invalid_stars"),
        F.avg(F.when(_valid_stars(), stars)).alias("mean_stars"),
    )


def top_rated_products_by_category(catalog: DataFrame, n: int = 5, min_rated: int = 5) -> DataFrame:
    """Best ``n`` products per category among those with ``min_rated`` valid ratings."""
    bundles = product_review_bundles(catalog, keep_rated=True)
    eligible = bundles.where((F.col("rated_reviews") >= min_rated) & F.col(KEY).isNotNull())
    order = [F.col("mean_stars").desc_nulls_last(), F.col("review_count").desc(), F.col(ID).asc()]
    ranked = top_n_per_group(eligible, [KEY], order, n)
    return ranked.select(KEY, "rank", ID, "name", "mean_stars", "review_count")


def category_summary(catalog: DataFrame) -> DataFrame:
    """Per-category totals: documents by type, stock units and price range.

    Two aggregations: per ``(categoryName, product key)`` (so a product and its
    reviews meet without a join), then per category.
    """
    doc_type = F.col("docType")
    is_product = doc_type == F.lit(PRODUCT)
    is_review = doc_type == F.lit(REVIEW)
    pk = F.when(is_product, F.col(ID)).when(is_review, F.col("productId"))
    per_product = catalog.groupBy(KEY, pk.alias(PRODUCT_KEY)).agg(
        F.count(F.when(is_product, F.lit(1))).alias("products"),
        F.count(F.when(is_review, F.lit(1))).alias("reviews"),
        F.count(F.when(~F.coalesce(is_product | is_review, F.lit(False)), F.lit(1))).alias("other_docs"),
        F.sum(F.when(is_product, F.col("inventory"))).alias("inventory_units"),
        F.min(F.when(is_product, F.col("currentPrice"))).alias("min_price"),
        F.max(F.when(is_product, F.col("currentPrice"))).alias("max_price"),
    )
    reviewed = (F.col("products") > 0) & (F.col("reviews") > 0)
    return per_product.groupBy(KEY).agg(
        F.sum("products").cast("bigint").alias("products"),
        F.sum("reviews").cast("bigint").alias("reviews"),
        F.sum("other_docs").cast("bigint").alias("other_docs"),
        F.coalesce(F.sum("inventory_units"), F.lit(0)).cast("bigint").alias("inventory_units"),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
        F.count(F.when(reviewed, F.lit(1))).alias("reviewed_products"),
    )


def partition_key_counts(catalog: DataFrame) -> DataFrame:
    """Documents, products and reviews per partition key value."""
    return catalog.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("docs"),
        F.count(F.when(F.col("docType") == F.lit(PRODUCT), F.lit(1))).alias("products"),
        F.count(F.when(F.col("docType") == F.lit(REVIEW), F.lit(1))).alias("reviews"),
    )


def hot_partition_report(catalog: DataFrame, hot_share: float = 0.05) -> DataFrame:
    """Per partition key: counts, share of all documents, and a hot flag.

    The grand total is a scalar subquery over the per-key counts, so the keys
    stay spread over all tasks.
    """
    counts = partition_key_counts(catalog)
    total = counts.agg(F.sum("docs")).scalar()
    return counts.select(
        KEY, "docs", "products", "reviews", (F.col("docs") / total).alias("share")
    ).withColumn("hot", F.col("share") >= F.lit(hot_share))


def cross_category_ids(catalog: DataFrame) -> DataFrame:
    """Ids found under two or more partition keys (null counts as a key)."""
    pairs = catalog.select(ID, KEY).distinct()
    grouped = pairs.groupBy(ID).agg(
        F.count(F.lit(1)).alias("categories"),
        F.sort_array(F.collect_list(F.struct(F.col(KEY).alias("k")))).alias("_keys"),
    )
    return grouped.where(F.col("categories") >= 2).select(
        ID, "categories", F.transform("_keys", lambda s: s["k"]).alias("category_list")
    )


def duplicate_identity_report(docs: DataFrame) -> DataFrame:
    """Identities stored more than once, split into exact copies and versions.

    Rows are first grouped on every column (nulls equal), which folds exact
    copies map-side, then grouped on the identity.
    """
    distinct_rows = docs.groupBy(*docs.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_identity = distinct_rows.groupBy(*IDENTITY).agg(
        F.sum("_copies").alias("rows"),
        F.count(F.lit(1)).alias("versions"),
        F.sort_array(F.collect_list("_ts"), asc=False).alias("_ts_desc"),
    )
    ts_tied = (F.size("_ts_desc") >= 2) & (F.col("_ts_desc")[0] == F.col("_ts_desc")[1])
    return per_identity.where(F.col("rows") >= 2).select(
        KEY,
        ID,
        "rows",
        "versions",
        (F.col("rows") - F.col("versions")).alias("copies"),
        F.coalesce(ts_tied, F.lit(False)).alias("ts_tied"),
    )


def normalize_key(col):
    """Partition key with surrounding white space removed and letters lower-cased."""
    return F.lower(F.regexp_replace(col, r"^\s+|\s+$", ""))


def category_key_variants(docs: DataFrame) -> DataFrame:
    """Partition key values differing only in case or surrounding white space.

    Rows are counted per raw key first, so the second grouping sees one row
    per distinct key however many documents a hot key holds.
    """
    raw = docs.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(F.count(F.lit(1)).alias("_n"))
    grouped = raw.groupBy(normalize_key(F.col(KEY)).alias("normalized")).agg(
        F.sort_array(F.collect_list(KEY)).alias("variants"),
        F.sum("_n").alias("rows"),
    )
    return grouped.where(F.size("variants") >= 2)


QUALITY_CHECKS = [
    "null_doc_type",
    "unknown_doc_type",
    "null_category",
    "empty_category",
    "untrimmed_category",
    "product_null_price",
    "product_nonpositive_price",
    "product_negative_inventory",
    "review_null_stars",
    "review_stars_out_of_range",
    "orphan_review",
    "null_ts",
]


def catalog_quality_report(catalog: DataFrame) -> DataFrame:
    """Number of documents failing each basic data rule; every rule listed."""
    doc_type = F.col("docType")
    key = F.col(KEY)
    is_product = doc_type == F.lit(PRODUCT)
    is_review = doc_type == F.lit(REVIEW)
    rules = {
        "null_doc_type": doc_type.isNull(),
        "unknown_doc_type": doc_type.isNotNull() & ~is_product & ~is_review,
        "null_category": key.isNull(),
        "empty_category": key == F.lit(""),
        "untrimmed_category": key.rlike(r"^\s|\s$"),
        "product_null_price": is_product & F.col("currentPrice").isNull(),
        "product_nonpositive_price": is_product & (F.col("currentPrice") <= 0),
        "product_negative_inventory": is_product & (F.col("inventory") < 0),
        "review_null_stars": is_review & F.col("stars").isNull(),
        "review_stars_out_of_range": is_review & ~F.col("stars").between(1, 5),
        "null_ts": F.col("_ts").isNull(),
    }
    # A review is an orphan when its (categoryName, product key) group holds no product.
    pk = F.when(is_product, F.col(ID)).when(is_review, F.col("productId"))
    keyed = catalog.withColumn(PRODUCT_KEY, pk).withColumn("_has", _has_product())
    rules["orphan_review"] = is_review & (F.col("_has") == 0)
    counts = keyed.agg(*[F.count(F.when(cond, F.lit(1))).alias(name) for name, cond in rules.items()])
    stacked = ", ".join(f"'{c}', `{c}`" for c in QUALITY_CHECKS)
    return counts.selectExpr(f"stack({len(QUALITY_CHECKS)}, {stacked}) AS (check, n)")


class DocTypeSplit(NamedTuple):
    products: DataFrame
    reviews: DataFrame
    rejected: DataFrame


PRODUCT_COLUMNS = [
    "id", "docType", "categoryName", "productId", "name", "description",
    "currentPrice", "inventory", "priceHistory",
]
REVIEW_COLUMNS = ["id", "docType", "categoryName", "productId", "stars", "reviewText"]


def split_doc_types(catalog: DataFrame) -> DocTypeSplit:
    """Product table, review table, and everything of neither type apart.

    System properties (``_`` columns) are kept in all three outputs.
    """
    system = [c for c in catalog.columns if c.startswith("_")]
    doc_type = F.col("docType")
    products = catalog.where(doc_type == F.lit(PRODUCT)).select(*PRODUCT_COLUMNS, *system)
    reviews = catalog.where(doc_type == F.lit(REVIEW)).select(*REVIEW_COLUMNS, *system)
    rejected = catalog.where(~F.coalesce(doc_type.isin(PRODUCT, REVIEW), F.lit(False)))
    return DocTypeSplit(products, reviews, rejected)


__all__ = [
    "current_catalog",
    "search_products",
    "search_products_and_reviews",
    "category_price_leaders",
    "product_review_bundles",
    "orphan_reviews",
    "product_rating_summary",
    "top_rated_products_by_category",
    "category_summary",
    "hot_partition_report",
    "cross_category_ids",
    "duplicate_identity_report",
    "category_key_variants",
    "catalog_quality_report",
    "split_doc_types",
    "project_fields",
]
