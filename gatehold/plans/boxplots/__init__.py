"""Departure delay distributions: box plots and outliers."""
