"""Readers and writers for landing directories, the delivery archive, cleaned files and tables."""
