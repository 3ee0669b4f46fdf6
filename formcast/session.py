"""Session helpers and the shared storage folder.

Jobs that store tables or models write below one shared folder. On a cluster
that folder is the one named by ``spark.checkpoint.dir`` (it must be visible to
every executor, e.g. HDFS or an object store); a job never invents a
machine-local folder. ``formcast.warehouse.dir`` may point elsewhere.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "formcast.warehouse.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "formcast", **conf: str) -> SparkSession:
    """Session with adaptive execution on and the web UI off."""
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder, or None when unset."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def warehouse_dir(spark: SparkSession) -> str:
    """Root folder for stored tables, models and stream progress."""
    explicit = spark.conf.get(WAREHOUSE_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    shared = checkpoint_dir(spark)
    if not shared:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "No shared folder: set spark.checkpoint.dir (or "
                f"{WAREHOUSE_CONF}) to a location every executor can reach.")
        # A local session (one machine) gets a fresh folder of its own.
        shared = tempfile.mkdtemp(prefix="formcast-")
        spark.sparkContext.setCheckpointDir(shared)
        shared = spark.sparkContext.getCheckpointDir() or shared
    return shared.rstrip("/") + "/formcast"


def source_key(source_dir: str) -> str:
    """Short stable name of a source folder, for state kept per source
    (stream progress, models trained from it)."""
    import hashlib
    return hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]


def table_path(spark: SparkSession, *parts: str) -> str:
    """Path of a stored table below the warehouse folder."""
    return "/".join([warehouse_dir(spark), *parts])


def cut_lineage(df, name: str):
    """Write ``df`` as a Parquet stage table ``name`` below the shared folder
    and return a DataFrame reading it back, so later plans start there.

    One job writes it (a reliable RDD checkpoint would run the plan twice);
    the stage is overwritten by the next run of the same job.
    """
    target = table_path(df.sparkSession, "_stages", name)
    df.write.mode("overwrite").parquet(target)
    return df.sparkSession.read.parquet(target)


def run_concurrently(tasks, max_workers: int | None = None) -> list:
    """Run independent driver-side calls that each submit Spark jobs, side by
    side, so small jobs (one table write, one model fit) share the cluster
    instead of queueing. Results come back in task order."""
    from concurrent.futures import ThreadPoolExecutor
    tasks = list(tasks)
    with ThreadPoolExecutor(max_workers=max_workers or max(len(tasks), 1)) as pool:
        return [f.result() for f in [pool.submit(t) for t in tasks]]
