"""Ingest incremental batches line by line, so one malformed line never fails an entire file."""
