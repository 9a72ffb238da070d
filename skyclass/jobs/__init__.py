"""Batch jobs over the weather tables.

Every job takes a SparkSession and the table directory, and returns its main result. Jobs that write
tables, reports or models also take ``output_dir``, which defaults to a new directory in the cluster's
shared storage. Modules ending in ``_sql`` hold equivalent reference queries in portable SQL, used by the tests.
"""
