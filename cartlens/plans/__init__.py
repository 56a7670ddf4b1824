"""End-to-end jobs: each reads the given tables, runs an operator or a whole
pipeline, and returns its result as a DataFrame."""
