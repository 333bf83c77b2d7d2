"""Reports on customer identity and purchasing behaviour."""
