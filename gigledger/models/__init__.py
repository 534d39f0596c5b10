"""Models trained on the published events."""
