"""Shared SQL text for the statements kept beside each job.

These statements restate what a job returns in plain SQL over the raw tables,
so tests can run them on an independent engine and compare results.
"""

# The current catalog: per (categoryName, id) the row with greatest _ts, then _etag.
CURRENT_CATALOG_CTE = """
cur AS (
    SELECT * EXCLUDE (_rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY categoryName, id ORDER BY _ts DESC NULLS LAST, _etag DESC NULLS LAST) AS _rn
        FROM catalog_docs)
    WHERE _rn = 1
)"""

# Current products and reviews, exact docType match.
PRODUCTS_REVIEWS_CTE = CURRENT_CATALOG_CTE + """,
products AS (SELECT * FROM cur WHERE docType = 'product'),
reviews AS (SELECT * FROM cur WHERE docType = 'review')"""
