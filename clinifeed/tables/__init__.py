"""Warehouse tables and their update rules."""
