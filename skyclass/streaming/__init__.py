"""Structured Streaming jobs that process new files as they are added to a table.

By default a job processes all available data, stops and returns its table; ``Pace`` can keep it
running. When restarted with the same ``output_dir``, it resumes from its checkpoint without losing or
duplicating rows. No watermark is set, since redeliveries and corrections may arrive arbitrarily late.
"""
