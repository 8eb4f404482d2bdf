"""Data quality checks and audits for raw files, bronze runs, the trip log and the star schema."""
