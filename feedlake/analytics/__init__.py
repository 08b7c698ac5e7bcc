"""Reports, trends and models on the synced recall table."""
