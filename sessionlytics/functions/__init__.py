"""Column expressions: local wall-clock keys, per-session fields, and
helpers for evaluating expressions once per row."""
