"""Storage, catalog and network I/O."""
