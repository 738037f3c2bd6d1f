"""End-to-end jobs: ingestion, accounting, exports and the SQL session."""
