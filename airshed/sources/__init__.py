"""Readers for tables, zip archives, CSV files and lookup lists."""
