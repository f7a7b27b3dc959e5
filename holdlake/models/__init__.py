"""Models trained on historical data. Each is fit on aggregated counts and evaluated on later data."""
