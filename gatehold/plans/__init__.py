"""Batch analyses and jobs, one package per subject.

In each package, the topic modules hold DataFrame transformations. ``queries`` runs them on the tables in a data
directory, writing any output to a new path in the shared directory. ``sql`` holds equivalent DuckDB queries,
kept as simple as possible, which the tests use as a reference.
"""
