"""The long-form report store and the current-state lead table."""
