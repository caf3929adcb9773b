"""Historical analysis of the daily snapshots, and stored tables that load them incrementally."""
