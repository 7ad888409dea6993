"""Loads, repairs and reports over raw app logs."""
