"""I/O for input tables, text logs, result tables and scratch storage."""
