"""Compare exports and update stored tables incrementally."""
