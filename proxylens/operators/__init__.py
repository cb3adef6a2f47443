"""operators of the proxy log analytics package."""
