"""Read-only reports that select, round and sort gold relations for display."""
