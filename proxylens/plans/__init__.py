"""plans of the proxy log analytics package."""
