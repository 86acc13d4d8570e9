"""Vector column expressions: validity, norms, dot products and cosine.

Arithmetic is done in double on float elements, by built-in higher-order
functions that are linear in the vector length.  To scale every element by a
per-row value, that value is bound as the only element of an array; named in
the inner lambda, Catalyst would inline it there and compute it for every element.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The container's vector policy: 1536 float32 values compared by cosine.
DIMENSIONS = 1536
DISTANCE = "cosine"


def _d(x: Column) -> Column:
    return x.cast("double")


def sum_of_squares(v: Column) -> Column:
    return F.aggregate(v, F.lit(0.0).cast("double"), lambda acc, x: acc + _d(x) * _d(x))


def norm(v: Column) -> Column:
    """Euclidean length in double."""
    return F.sqrt(sum_of_squares(v))


def dot(a: Column, b: Column) -> Column:
    """Dot product in double; null when the lengths differ."""
    return F.when(
        F.size(a) == F.size(b),
        F.aggregate(F.zip_with(a, b, lambda x, y: _d(x) * _d(y)), F.lit(0.0).cast("double"), lambda acc, x: acc + x),
    )


def cosine_similarity(a: Column, b: Column) -> Column:
    """Dot product over the product of norms, in double; null for a zero norm."""
    return F.try_divide(dot(a, b), norm(a) * norm(b))


def vector_status(v: Column, dimensions: int = DIMENSIONS) -> Column:
    """``missing``, ``wrong_dimensions``, ``non_finite``, ``zero_norm`` or ``ok`` (first that applies)."""
    bad = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))
    return (
        F.when(v.isNull(), "missing")
        .when(F.size(v) != dimensions, "wrong_dimensions")
        .when(bad, "non_finite")
        .when(F.forall(v, lambda x: x == 0), "zero_norm")
        .otherwise("ok")
    )


def unit(v: Column, length: Column) -> Column:
    """Each element divided by ``length`` in double, as float; null for a zero length."""
    scaled = F.transform(F.array(length), lambda n: F.transform(v, lambda x: (_d(x) / n).cast("float")))
    return F.when(length != 0, scaled[0])
