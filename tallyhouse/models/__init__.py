"""Models trained on an earlier period of warehouse data and applied to a later one."""
