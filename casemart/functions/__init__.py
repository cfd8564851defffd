"""Column expressions for timestamps, strict parsing, keyword rules and wait-time statistics."""
