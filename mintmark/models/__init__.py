"""Bronze, silver and gold models, each defined as a DataFrame transformation."""
