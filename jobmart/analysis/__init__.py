"""Reports on postings and enriched records. Each function maps DataFrames to a DataFrame."""
