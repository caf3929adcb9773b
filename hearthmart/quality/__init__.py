"""Data quality: tests that gate the marts, and diagnostic reports on the input data."""
