"""Jobs that write EXT, AMET and STOK files."""
