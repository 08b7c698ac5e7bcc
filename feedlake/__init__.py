"""Sync a paginated JSON feed of product recalls into a keyed table, then search, audit and analyse it with Spark."""
