"""Structured Streaming jobs: landing-folder ingestion and continuously maintained reports.

Every query keeps its progress in a checkpoint folder, so a stopped query
restarts where it left off. Sinks are either Spark's file sink (exactly-once
through its own commit log) or ``foreachBatch`` writers that overwrite a
folder named for the batch id, which makes a replayed batch idempotent.
"""
