"""Spark session defaults and the shared folder for durable intermediate state."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: UTC dates, adaptive execution (runtime
# broadcast choice, partition coalescing, skew splitting) and no web UI.
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app: str = "districtlens",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the library's defaults."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = dict(BASE_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def state_root(spark: SparkSession) -> str:
    """Folder for checkpoints, stored tables and stream progress.

    On a cluster this is the shared folder named by ``spark.checkpoint.dir``.
    Only a local session without that setting gets a fresh private folder,
    which is then recorded in the setting so later calls agree.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        root = configured.rstrip("/")
    else:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for durable job state")
        root = tempfile.mkdtemp(prefix="districtlens-state-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{root}/rdd")
    return root


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused sub-folder of the state root for one run of one job."""
    import uuid

    return f"{state_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def temporary_folder(spark: SparkSession, name: str) -> str:
    """A ``fresh_folder`` that Spark's driver removes when its process ends."""
    target = fresh_folder(spark, name)
    path = spark._jvm.org.apache.hadoop.fs.Path(target)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    files.mkdirs(path)
    files.deleteOnExit(path)
    return target


def materialize(frame, name: str = "stage", spread: bool = True):
    """Write ``frame`` once as Parquet under the shared state folder and continue from the written copy.

    Cuts lineage: readers scan the written files instead of recomputing the
    plan, a lost executor does not trigger recomputation of upstream stages,
    and the optimizer sizes later joins from the real file sizes. Each call
    writes a new folder, so concurrent runs never share one; it is removed
    when the session's process ends.

    Spark packs small files into few read splits. When the written copy
    comes back in fewer splits than the cluster runs tasks at once, it is
    spread round-robin, so work that grows from it (joins that fan rows out)
    still uses every core; a large copy keeps its file splits untouched.
    ``spread=False`` leaves that out for a copy that is only joined or grouped,
    which deals its rows out by key anyway.
    """
    spark = frame.sparkSession
    target = f"{temporary_folder(spark, name)}/data"
    frame.write.parquet(target)
    written = spark.read.schema(frame.schema).parquet(target)
    cores = spark.sparkContext.defaultParallelism
    if spread and written.rdd.getNumPartitions() < cores:
        written = written.repartition(cores)
    return written
