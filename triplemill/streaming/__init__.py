"""Structured Streaming jobs that incrementally update tables from incoming dump shards, uploads and patches."""
