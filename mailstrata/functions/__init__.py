"""Column expressions for JSON values, date and time arithmetic, file paths and strings."""
