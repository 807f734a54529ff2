"""Writers for CSV exports and for tables that persist between job runs."""
