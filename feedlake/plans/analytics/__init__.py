"""Analytics jobs: trends, firms, events, approximate aggregates and models."""
