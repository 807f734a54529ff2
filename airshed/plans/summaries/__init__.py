"""Concentration statistics by site, region and time."""
