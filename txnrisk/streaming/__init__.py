"""Structured Streaming jobs: the scoring job, its sinks and progress tracking."""
