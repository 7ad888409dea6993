"""Reports and backfills over page views."""
