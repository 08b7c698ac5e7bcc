"""Structured Streaming jobs that incrementally update tables from newly landed files."""
