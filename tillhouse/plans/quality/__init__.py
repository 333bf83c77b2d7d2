"""Data quality audits of keys, relationships and values that are not validated at load time."""
