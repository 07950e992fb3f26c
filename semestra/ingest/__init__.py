"""Portal data ingestion jobs: CSV import, export loading, cleaning, corrections and raw events."""
