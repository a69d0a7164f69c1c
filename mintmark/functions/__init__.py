"""Column functions. Each takes column names or SQL expressions as text and returns a ``Column`` of built-ins."""
