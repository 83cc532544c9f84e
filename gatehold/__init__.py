"""Flight-delay analytics on Apache Spark.

``functions`` contains column expressions, ``operators`` reusable DataFrame transformations, ``sources``
readers and writers, ``plans`` batch analyses and jobs, and ``streaming`` the streaming jobs.
"""
