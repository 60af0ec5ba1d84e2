"""operators of gridlens."""
