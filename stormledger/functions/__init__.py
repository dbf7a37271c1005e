"""Spark SQL expression builders for parsing string values in the source data.

Each builder takes a SQL string, usually a column name, and returns a SQL string for ``selectExpr``,
``functions.expr`` or ``spark.sql``. The expressions use only built-in functions, never raise on
malformed input, and give the same result regardless of session time zone or ANSI mode.
"""
