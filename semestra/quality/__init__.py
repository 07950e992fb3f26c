"""Data quality checks that profile the tables and detect issues with downstream impact."""
