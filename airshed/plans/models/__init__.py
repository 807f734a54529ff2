"""Models fitted to the readings."""
