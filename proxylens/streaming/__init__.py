"""streaming of the proxy log analytics package."""
