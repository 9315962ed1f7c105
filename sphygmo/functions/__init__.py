"""Column expressions: loose-JSON access, clinical rules, text and time helpers."""
