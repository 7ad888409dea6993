"""Sales reports by product, region and buyer."""
