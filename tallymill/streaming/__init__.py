"""Structured Streaming jobs that incrementally update stored tables and resume exactly where they stopped."""
