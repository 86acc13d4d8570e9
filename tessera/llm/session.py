"""Set-up of a session for jobs whose rows hold whole texts."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tessera.session import ship_library, use_small_batches


def prepare(spark: SparkSession) -> None:
    """Ship the library to the Python workers and send them texts in small batches."""
    ship_library(spark)
    use_small_batches(spark)
