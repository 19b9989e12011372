"""Incremental ingestion with Structured Streaming.

Each layer is appended by its own query with its own checkpoint, run with an
``availableNow`` trigger: the query processes everything that is new, commits,
and stops. A restart resumes from the checkpoint, so a file is read once and
the deduplication state carries over.
"""
