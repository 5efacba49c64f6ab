"""Structured Streaming jobs that process trip files from a landing directory.

Each job resumes from its checkpoint and returns the running query. By default the query stops once it has
processed all available files; pass a ``trigger`` such as ``{"processingTime": "1 minute"}`` to keep it
running.

None of the jobs sets a watermark. Files arrive months late and out of order, and a single meter with its clock
set to 2037 would advance the watermark past every valid row. The jobs also avoid Spark's state store: rows are
deduplicated against the stored trip table, and running totals are merged directly into their output table.
"""
