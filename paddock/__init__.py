"""paddock: Spark jobs that turn fetched motor-racing API pages and exported
session tables into validated lake datasets.

Subpackages:
  sources    reading input tables, the lake listing and the paged HTTP API
  functions  column expressions (value normalisation, integer parsing, JSON)
  operators  DataFrame -> DataFrame building blocks, keyed by race or session
  sinks      lake writers (partitioned overwrite, insert-only, staging, exact keys)
  plans      the six ingest jobs and the reports built from them
  streaming  resumable Structured Streaming versions of the landing and laps jobs
"""

__all__ = ["sources", "functions", "operators", "sinks", "plans", "streaming"]
