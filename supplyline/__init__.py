"""Spark-native analytics for supply data.

Suppliers, parts, projects and the shipments that link them are read from
Parquet (or a relational server) as DataFrames. Every analysis, mutation,
audit and stream in this package is a DataFrame transformation, so Catalyst
plans it and Spark runs it on as many executors as the data needs.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
