"""Spatial reports based on site and state locations."""
