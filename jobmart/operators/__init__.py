"""Domain-independent DataFrame operators designed to stay parallel on skewed data."""
