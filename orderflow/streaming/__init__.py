"""Structured Streaming forms of intake, landing, curation, deduplication and metrics.

Sources are Kafka topics or folders read as file streams; sinks are file
sinks (exactly once through their commit log) or ``foreachBatch`` merges
that are idempotent per key, so a replayed micro-batch changes nothing.
Every query keeps a checkpoint and resumes from it after a restart.
"""
