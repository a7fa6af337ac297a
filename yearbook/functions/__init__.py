"""Column expressions: parsing, calendar labels, string length limits and JSON access."""
