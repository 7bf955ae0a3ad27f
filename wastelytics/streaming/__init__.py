"""Structured Streaming versions of ingest, container state, alerts, rollups and points.

Every stream is checkpointed, so a restart resumes where it stopped; sinks are either
Spark's exactly-once file sink or ``foreachBatch`` writers that are idempotent when a
micro-batch is replayed.
"""
