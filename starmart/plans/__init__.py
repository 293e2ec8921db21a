"""Storage, the ETL pipeline, incremental maintenance and the jobs over source tables."""
