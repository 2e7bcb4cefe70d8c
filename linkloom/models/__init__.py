"""Models trained on feed and store data."""
