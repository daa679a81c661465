"""Streaming jobs that incrementally update stored tables as transactions arrive."""
