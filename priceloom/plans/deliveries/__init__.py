"""Ingestion of raw CSV exports with inconsistent headers, ragged records and shifted columns."""
