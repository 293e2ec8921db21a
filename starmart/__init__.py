"""starmart: turn raw song-play activity logs and a song catalog into a star schema on Spark.

The package is organised by the role a piece of code plays in the pipeline:

- ``starmart.functions``  column expressions (byte-width text cuts, epoch to time parts, value casts)
- ``starmart.sources``    reading the raw feeds: JSON files, raw text lines, file inventories
- ``starmart.operators``  DataFrame -> DataFrame transformations: staging, the star builds,
                          keys, star joins, reports, data-quality checks and approximations
- ``starmart.plans``      table storage (bucketed Parquet tables), the ETL pipeline and
                          incremental maintenance jobs, plus ``jobs`` binding them to source tables
- ``starmart.streaming``  Structured Streaming versions of the loads and reports
"""

__all__ = ["schemas"]
