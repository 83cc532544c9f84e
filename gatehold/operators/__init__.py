"""Reusable DataFrame transformations that return exact results even under heavy key skew."""
