"""Column expressions. Each takes column names and returns a ``Column`` built from SQL built-ins."""
