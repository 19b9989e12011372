"""Column expressions: parsing, normalising, hashing and exact statistics."""
