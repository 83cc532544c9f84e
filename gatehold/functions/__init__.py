"""Column expressions over flight data.

Arguments are column names or SQL expressions. All expressions are evaluated in the JVM and are independent
of the session time zone.
"""
