"""Column profiling for the stored table."""
