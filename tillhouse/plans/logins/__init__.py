"""Reports on login activity."""
