"""Market sizing and audience selection jobs."""
