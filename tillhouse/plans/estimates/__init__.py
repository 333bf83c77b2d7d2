"""Sketches and samples that trade a bounded error for much cheaper queries."""
