"""Structured Streaming jobs that update stored tables as feed data arrives."""
