"""DataFrame operations shared by the batch and streaming jobs."""
