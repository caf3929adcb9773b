"""Market analyses beyond the five marts."""
