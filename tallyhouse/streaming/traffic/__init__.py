"""Streaming jobs that process page views."""
