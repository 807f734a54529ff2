"""Data quality checks for dropped, duplicate, missing and implausible readings."""
