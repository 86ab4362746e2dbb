"""Readers of the input tables and the archive store, and writers of stage tables."""
