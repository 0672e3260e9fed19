"""Generic distributed operators with no movie-specific logic."""
