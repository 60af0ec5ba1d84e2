"""streaming of gridlens."""
