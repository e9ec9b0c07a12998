"""Pricing and review analytics for a game store's catalogue, on PySpark."""

__version__ = "0.1.0"
