"""Individual sync steps, from pagination to flattened records."""
