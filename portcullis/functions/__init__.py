"""Column expressions: parsing, time arithmetic, request predicates and aggregates."""
