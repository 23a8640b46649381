"""Consultation reports for the configured countries."""
