"""Models trained on the feed and its history. Training stores a model and scoring loads it."""
