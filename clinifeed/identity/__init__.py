"""Identity resolution: detect shared customer IDs and people with multiple IDs."""
