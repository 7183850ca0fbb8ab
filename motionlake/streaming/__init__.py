"""Structured Streaming versions of ingest, segmentation and the limit checks."""
