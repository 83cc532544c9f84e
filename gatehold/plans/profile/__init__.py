"""Delay profiles by airport and calendar day."""
