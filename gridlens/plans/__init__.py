"""plans of gridlens."""
