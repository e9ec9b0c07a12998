"""Dashboard queries against the clean table, run individually or in batches."""
