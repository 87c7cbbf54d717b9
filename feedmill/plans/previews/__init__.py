"""Dry-run jobs that preview publishing output without writing anything."""
