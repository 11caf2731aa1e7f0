"""Column expressions that run in the JVM and support both batch and streaming DataFrames.

Functions take column names. Longer expressions are written in Spark SQL, which needs a single
JVM call where the equivalent Column operators would need hundreds.
"""
