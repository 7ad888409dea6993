"""Streaming jobs that consume change data capture (CDC) records."""
