"""Structured Streaming jobs that incrementally process the feed and its pointer."""
