"""Structured Streaming versions of the catalog jobs.

Every stream here writes through ``foreachBatch`` into tables partitioned by
micro-batch id: a batch replayed after a restart overwrites its own partition,
so together with the query checkpoint each input row takes effect exactly
once.  Redelivered records are dropped with ``dropDuplicatesWithinWatermark``,
whose state the watermark releases.
"""
