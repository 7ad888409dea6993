"""Streaming jobs that process raw app logs."""
