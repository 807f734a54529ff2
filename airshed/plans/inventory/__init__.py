"""Inventory reports and extracts for exploring the data before export."""
