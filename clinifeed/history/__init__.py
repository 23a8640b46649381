"""Customer location history, plus change tracking and audits for the current-country table."""
