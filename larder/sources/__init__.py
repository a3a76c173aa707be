"""Readers for the raw retail tables and the boundary normalization."""
