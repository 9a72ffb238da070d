"""Clean weather measurements, train classifiers and evaluate them on Apache Spark.

``functions``  column-level SQL expression builders
``sources``    table and CSV readers, and result writers
``operators``  single-step transformations that return a DataFrame or a small fitted object
``plans``      preprocessing and experiment pipelines for any labelled table
``ml``         the operators as Spark ML pipeline stages
``jobs``       batch jobs over the weather tables
``streaming``  streaming jobs that consume the feeds
"""

__version__ = "0.1.0"
