"""Streaming versions of ingestion, rating updates and serving.

No stream uses a watermark, so late rows are never dropped. Checkpoints are stored alongside the output,
and each micro-batch is committed under its batch id, so replaying it after a restart is idempotent.
"""
