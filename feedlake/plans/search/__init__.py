"""Search, faceting and pagination jobs."""
