"""Document identity and last-writer-wins ordering as column expressions.

A document is identified by ``(categoryName, id)``: exact strings, case and
white space significant, a null partition key equal to another null key and
different from ``''``.  Versions of one document are ordered by ``_ts`` (null
lowest), then ``_etag`` in plain string order (null lowest).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY = "categoryName"
ID = "id"
IDENTITY = (KEY, ID)


def lww_order(ts: str = "_ts", etag: str = "_etag") -> list[Column]:
    """Sort expressions putting the winning version first."""
    return [F.col(ts).desc_nulls_last(), F.col(etag).desc_nulls_last()]


def same_identity(left: DataFrame, right: DataFrame, right_id: str = ID, left_id: str = ID) -> Column:
    """Join condition matching identities, null partition keys equal."""
    return left[KEY].eqNullSafe(right[KEY]) & (left[left_id] == right[right_id])


def identity_text(key: str = KEY, id_col: str = ID) -> Column:
    """One string per identity that keeps a null key apart from ``''``.

    Used where a single hashable value per identity is needed, such as
    distinct-count sketches.
    """
    tagged_key = F.coalesce(F.concat(F.lit("k"), F.col(key)), F.lit("n"))
    return F.concat(tagged_key, F.lit("\u0000"), F.col(id_col))


def utc_day(ts_col: str) -> Column:
    """UTC calendar day of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts_col)) / 86400).cast("int"))


def utc_hour_start(epoch_seconds: Column) -> Column:
    """Start of the UTC hour holding an epoch-seconds value, as a timestamp."""
    return F.timestamp_seconds(F.floor(epoch_seconds / 3600) * 3600)
