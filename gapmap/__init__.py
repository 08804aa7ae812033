"""Unmet ride-demand analytics on Spark: cleaning, hexagonal map layers, breakdowns and streams."""
