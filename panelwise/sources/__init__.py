"""Readers for the landed tables, each with a declared schema."""
