"""Readers of the raw input tables and the store that holds written tables."""
