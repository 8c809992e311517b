"""Column expressions for time arithmetic, JSON parsing and validation."""
