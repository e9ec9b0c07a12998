"""Analyses of the clean table that supplement the marts: trends, bands, genres and publishers."""
