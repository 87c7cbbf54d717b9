"""Data sources and sinks: raw zones, the product zone and stored tables."""
