"""plans of themeweave."""
