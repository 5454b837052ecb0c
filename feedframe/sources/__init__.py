"""Readers and writers for landed files and exported tables."""
