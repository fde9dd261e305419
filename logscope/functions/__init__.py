"""Column functions: calendar arithmetic, lenient parsing and JSON bodies."""
