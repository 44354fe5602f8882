"""Multi-step, multi-output pipelines: landing folder ingestion, exports and loads."""
