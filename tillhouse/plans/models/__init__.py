"""Models trained on the shop's historical data."""
