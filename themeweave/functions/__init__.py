"""functions of themeweave."""
