"""Incremental table updates with Structured Streaming.

Rows can arrive years late and must still be counted, so no watermark could safely evict Spark's streaming state. The
target table holds the state instead: each micro-batch is aggregated, merged into only the affected partitions and
committed under its batch ID. Batches that Spark replays after a restart are detected and have no effect.
"""
