"""End-to-end batch jobs. Each takes its inputs and writes a new version to an output directory."""
