"""The ingest jobs and the reports built from them."""
