"""Scalar and array expression builders.

These take and return Spark SQL strings for use with ``selectExpr`` and ``expr``. The tables have hundreds of
derived columns, and Spark parses SQL much faster than Python can build the equivalent ``Column`` objects.
"""
