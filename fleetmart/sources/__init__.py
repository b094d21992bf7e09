"""I/O for source files, connectors, stored tables and scratch storage."""
