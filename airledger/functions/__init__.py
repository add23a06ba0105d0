"""Column expressions for measurements, text, timestamps and coordinates."""
