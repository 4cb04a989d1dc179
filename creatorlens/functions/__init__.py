"""Column-level helpers: rounding, safe ratios, seeded hashing and statistics."""
