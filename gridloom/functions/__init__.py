"""Column expressions for arithmetic, text parsing, seeded random numbers and arrays."""
