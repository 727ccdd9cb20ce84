"""Column expressions: milestone parsing, spans and rule texts."""
