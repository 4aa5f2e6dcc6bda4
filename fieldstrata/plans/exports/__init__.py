"""Reading, cleaning and syncing raw CSV exports."""
