"""Structured Streaming entry points.

Corrections can arrive months late and must still be applied, so no watermark could safely evict a key, and
Spark's state would grow as large as the ledger. The streams therefore keep their state in store tables, and
commit each micro-batch atomically with its batch ID.
"""
