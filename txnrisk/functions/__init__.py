"""Column expressions: features, decisions, hashing and report formatting."""
