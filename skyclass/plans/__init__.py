"""End-to-end pipelines composed from operators, for any labelled table."""
