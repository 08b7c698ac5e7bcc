"""Streaming jobs, backfilled from the stored tables."""
