"""General-purpose operators that remain exact and distributed under key skew."""
