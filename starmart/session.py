"""Spark session settings for running the jobs, and the shared work folder.

On a cluster the session comes from the platform; ``work_root`` then reads the shared
folder named by ``spark.checkpoint.dir``. ``local_session`` is for tests and single-machine
runs only.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings the jobs are designed around: adaptive execution re-plans joins and shuffle
# partitions from real sizes and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def local_session(app: str = "starmart", cores: int | str = "*", shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.sources.bucketing.autoBucketedScan.enabled", "false")
    )
    for k, v in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables: the session's checkpoint directory.

    Where none is configured, a session on one machine gets a new temporary folder; on a
    cluster it is an error, since other machines could not read a machine-local folder.
    """
    d = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; configure a shared folder for intermediate tables")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="starmart-"))
        d = spark.sparkContext.getCheckpointDir()
    return d.rstrip("/")
