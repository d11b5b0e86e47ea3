"""Tables maintained incrementally by Structured Streaming.

Corrections and reports can arrive weeks late and must still be processed, so no watermark drops
late data. Each job keeps all its state in Spark's RocksDB state store, off the heap, for as long as
its output directory is in use; start a new directory each school or reporting year. Micro-batches
write absolute values by key, so replaying a batch after a restart is idempotent.
"""
