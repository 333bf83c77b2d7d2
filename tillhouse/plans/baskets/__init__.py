"""Market basket analysis: reports on products that are bought together."""
