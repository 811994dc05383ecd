"""Models trained on trip data."""
