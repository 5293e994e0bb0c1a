"""Column expressions and driver-side helpers for schema metadata."""
