"""Predicates and projections of the document query surface.

Parameters are always bound as literals, never spliced into SQL text, so a
value like ``x' OR '1'='1`` is just a category name that matches nothing.
Equality is exact and case-sensitive, and a null parameter matches nothing.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PRODUCT = "product"
REVIEW = "review"

_PY_TYPES = {
    T.StringType: (str,),
    T.LongType: (int,),
    T.IntegerType: (int,),
    T.DoubleType: (int, float),
    T.BooleanType: (bool,),
}


def _check_param(df: DataFrame, field: str, value) -> None:
    if value is None:
        return
    dtype = df.schema[field].dataType
    allowed = _PY_TYPES.get(type(dtype))
    if allowed is None:
        return
    if isinstance(value, bool) and not isinstance(dtype, T.BooleanType):
        raise TypeError(f"parameter for {field} must not be a boolean")
    if not isinstance(value, allowed):
        raise TypeError(f"parameter for {field} must be {dtype.simpleString()}, got {type(value).__name__}")


def filter_equals(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Keep rows whose fields equal every given value (terms joined by AND)."""
    cond = F.lit(True)
    for field, value in values.items():
        _check_param(df, field, value)
        lit = F.lit(value).cast(df.schema[field].dataType)
        cond = cond & (F.col(field) == lit)
    return df.where(cond)


def filter_doc_type(df: DataFrame, doc_type: str) -> DataFrame:
    """Keep one entity type of a mixed container (exact ``docType`` match)."""
    return filter_equals(df, {"docType": doc_type})


def project_fields(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Select named fields; a field absent from the schema comes back as null."""
    present = set(df.columns)
    return df.select(*[F.col(f) if f in present else F.lit(None).alias(f) for f in fields])


def system_property_names(df: DataFrame) -> list[str]:
    """Top-level columns holding store system properties (names starting with ``_``)."""
    return [c for c in df.columns if c.startswith("_")]


def strip_system_properties(df: DataFrame) -> DataFrame:
    """Drop every top-level column whose name starts with ``_``; nested keys stay."""
    return df.drop(*system_property_names(df))


def select_all(df: DataFrame) -> DataFrame:
    """Whole documents of mixed shape, system properties included, storage columns left out."""
    return df.select(*[c for c in df.columns if c not in ("_bucket", "_load")])
