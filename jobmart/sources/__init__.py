"""Readers and writers. Outputs are append-only: each result goes into a new version directory."""
