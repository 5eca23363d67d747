"""Storage I/O: table definitions, the warehouse directory, logs and archives."""
