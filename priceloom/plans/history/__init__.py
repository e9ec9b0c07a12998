"""Price history analysis based on the listing update feed."""
