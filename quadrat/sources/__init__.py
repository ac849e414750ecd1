"""Readers, report writers and stored tables."""
