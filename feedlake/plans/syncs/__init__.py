"""End-to-end syncs, from landed pages to the target table."""
