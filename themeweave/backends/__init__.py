"""backends of themeweave."""
