"""sources of the proxy log analytics package."""
