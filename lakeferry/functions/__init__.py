"""Column expressions for parsing and formatting text, JSON, CSV and object paths."""
