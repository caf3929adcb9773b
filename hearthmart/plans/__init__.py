"""Multi-step jobs: publishing, rebuilding, exporting, auditing, and the daily run that orchestrates them."""
