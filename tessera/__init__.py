"""tessera: partitioned JSON document containers on Apache Spark.

A document container is a collection of JSON documents keyed by a partition key
(``categoryName`` for the product catalog) and an ``id``.  This package keeps
such containers as Parquet tables and expresses every container operation as a
Spark DataFrame job: insert-only loads, last-writer-wins resolution of
competing versions, parameterized catalog queries, hash-bucketed storage and
cosine vector search, exact or through product quantization.

Sub-packages:

* ``tessera.functions``  column expressions (identity, ordering, vectors, JSON)
* ``tessera.sources``    tables, JSON feeds and the on-disk container format
* ``tessera.operators``  DataFrame -> DataFrame building blocks
* ``tessera.plans``      whole jobs taking ``(spark, data_dir)``
* ``tessera.streaming``  the same jobs driven by Structured Streaming
"""

__version__ = "0.1.0"
