"""Structured Streaming jobs: the feed producer, the line-delay table, the post jobs."""
