"""Column expressions: epoch-time arithmetic and strict JSON parsing."""
