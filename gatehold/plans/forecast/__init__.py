"""Delay forecasts per airport and calendar day, using linear regression on historical data."""
