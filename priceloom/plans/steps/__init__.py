"""Individual cleaning and mart transformations, for tracing the lineage of a published metric."""
