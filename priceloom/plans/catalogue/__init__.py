"""Transform a raw catalogue export into the clean table that every mart and analysis reads."""
