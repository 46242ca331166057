"""Streaming jobs that ingest sales, forecasts and workbooks from landing folders.

Late data is always accepted, so no job uses a watermark. Aggregates are persisted in tables, where
each batch updates only the affected days and commits its changes atomically with its batch ID.
Sales that were already emitted are tracked as deduplication keys in Spark's RocksDB state store.
"""
