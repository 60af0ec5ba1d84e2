"""sources of gridlens."""
