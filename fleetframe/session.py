"""Session settings, table loading and the shared working folder.

Every job in this package reads its inputs as Parquet tables and writes its
side outputs (audits, model bundles, partitioned copies) below the shared
folder that the cluster names in ``spark.checkpoint.dir``.  Nothing is ever
written to a machine-local temporary folder by the library itself.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

#: Settings every job relies on.  Times without a zone are read as UTC wall
#: clock, adaptive execution re-plans joins and splits skewed partitions.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "fleetframe", master: str | None = None,
                  conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the package defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_utc(spark: SparkSession) -> None:
    """Hourly bins and zone conversions are defined on UTC session time."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Load one Parquet table ``<folder>/<name>.parquet``."""
    ensure_utc(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Raises when the session has none: a job must never fall back to a folder
    that only one machine can see.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder below the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/fleetframe-runs/{job}/{uuid.uuid4().hex}"


def write_and_reload(df: DataFrame, path: str, partition_by: list[str] | None = None,
                     rows_per_file: int = 0) -> DataFrame:
    """Write ``df`` as Parquet and read it back, cutting the lineage.

    Reloading keeps the column order of ``df`` even when partition columns
    are moved to the folder names.  ``rows_per_file`` limits the rows of a file
    (0: no limit).  A small file is read by one task, so a table that later jobs
    work on for long should come in more files than there are cores.
    """
    writer = df.write.mode("errorifexists").option("maxRecordsPerFile", rows_per_file)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    spark = df.sparkSession
    reloaded = spark.read.schema(df.schema).option("basePath", path).parquet(path)
    return reloaded.select(*df.columns)
