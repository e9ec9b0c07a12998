"""Entity resolution for publisher names, game titles and listings."""
