"""Column-level expression builders.

These functions take and return Spark SQL strings. They are applied to every column of wide tables, where
parsing one string is many times cheaper than building the same expression from ``Column`` calls.
Only column names and numbers are interpolated into the SQL; string data is always passed as literals.
"""
