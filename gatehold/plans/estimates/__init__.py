"""Estimates with error bounds: quantile and distinct-count sketches, and bootstrap confidence intervals."""
