"""Jobs that load archives, metadata and late-arriving data into tables."""
