"""Reusable DataFrame transformations, all designed to tolerate key skew."""
