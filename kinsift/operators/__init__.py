"""Reusable DataFrame transformations that are robust to heavy key skew."""
