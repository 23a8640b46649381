"""Data quality checks and quarantines for deliveries, feed records and the staging history."""
