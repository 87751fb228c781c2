"""operators of themeweave."""
