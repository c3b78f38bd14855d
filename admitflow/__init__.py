"""Spark-native cleaning, validation, loading and analysis of hospital admission and billing records.

Every operator is a function from DataFrames to DataFrames (or a small job around such functions)
written with built-in Spark SQL expressions, so Catalyst can push filters into scans, prune columns
and plan joins, and the work scales with the cluster rather than with one process.
"""

__version__ = "0.1.0"
