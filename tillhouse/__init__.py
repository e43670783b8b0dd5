"""Retail data jobs on PySpark.

``functions`` contains column expressions, ``operators`` DataFrame transformations, ``sources`` readers and writers,
``streaming`` restartable streaming jobs, and ``plans`` the ready-to-run jobs that compose them.
"""
