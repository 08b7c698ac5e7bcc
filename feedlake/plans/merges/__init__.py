"""Jobs that merge changes into the stored table."""
