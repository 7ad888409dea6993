"""Readers and writers: stored tables, topics, keyed tables, dimensions and databases."""
