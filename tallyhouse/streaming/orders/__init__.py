"""Streaming jobs that process orders, order lines and payments."""
