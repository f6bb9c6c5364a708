"""Structured Streaming jobs: incremental ingest, deduplication and KPIs kept current.

Every job runs from a checkpoint location, so a stopped job restarts where
it left off. Sinks are either Spark's file sink (exactly once through its
commit log) or ``foreachBatch`` writes into a folder named by the batch id,
which a replayed batch overwrites rather than duplicates.
"""
