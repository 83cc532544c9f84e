"""Delay propagation between airports in the route network.

Each analysis first aggregates flights into routes in a single pass, then iterates only on the routes.
"""
