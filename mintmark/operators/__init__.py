"""Domain-agnostic DataFrame operators that take key, ordering and measure columns as parameters."""
