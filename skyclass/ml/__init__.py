"""Spark ML wrappers for the library's operators, usable with built-in stages in ``Pipeline`` and ``CrossValidator``.

``cleaning``        month extraction, deduplication, and missing value and outlier removal
``features``        scaling, label indexing, and vector assembly and unpacking
``classification``  the three classifiers and their evaluator, using string class labels

Every stage accepts its params as keyword arguments and supports standard Spark ML persistence.
"""
