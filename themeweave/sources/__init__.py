"""sources of themeweave."""
