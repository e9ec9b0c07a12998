"""Models of prices, ownership, genres and releases, trained on the clean table."""
