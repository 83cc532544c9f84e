"""Delay trends over time and comparisons across airports and airlines."""
