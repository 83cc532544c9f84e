"""Data quality and completeness checks to run before relying on an analysis."""
