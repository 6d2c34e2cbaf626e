"""Incremental jobs on Structured Streaming.

Sources are Parquet folders read as file streams. Sinks write one folder per
micro-batch (``epoch=<id>``) with overwrite, so a batch replayed after a
failure replaces its own output instead of adding to it; together with the
stream checkpoint this gives exactly-once results across stops and restarts.
"""
