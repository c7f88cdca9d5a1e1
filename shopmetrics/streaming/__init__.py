"""Structured Streaming jobs: the export and catalogue responses as they land."""
