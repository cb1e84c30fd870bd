"""Readers and writers for the landed source tables."""
