"""streaming of themeweave."""
