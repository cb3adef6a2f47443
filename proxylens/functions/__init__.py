"""functions of the proxy log analytics package."""
