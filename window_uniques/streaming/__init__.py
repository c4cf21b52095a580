"""Structured Streaming jobs: running counts with revisions, sinks and restart."""
