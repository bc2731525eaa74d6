"""Session helpers: a session tuned for the jobs, and the shared folder for lineage cuts and runs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "adtally", shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings every job here assumes.

    Timestamps in the reports carry no zone, so the session zone is pinned to UTC; adaptive query
    execution is on so shuffle sizes, skewed partitions and broadcast decisions are re-planned from
    runtime statistics.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        # The response manifest and the app registry are broadcast up to this size, so that delivered rows are not
        # shuffled by shard first and by key again.
        "spark.sql.autoBroadcastJoinThreshold": "128m",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        # Checkpoint files of merge inputs are removed by Spark once nothing references them.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Lineage cuts and job outputs that must survive the loss of an executor go here.  When the
    setting is absent and Spark runs in local mode (tests, a laptop) a private folder is created and
    registered; on a cluster an unset folder is an error, because a machine-local folder would not
    be visible to other executors.
    """
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder before running on a cluster")
        path = tempfile.mkdtemp(prefix="adtally-shared-")
        spark.conf.set(CHECKPOINT_CONF, path)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared folder for one run's tables, ledger and stream checkpoints."""
    return f"{shared_dir(spark)}/runs/{label}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return a frame that reads it back.

    Used before a frame's own input is overwritten, so that a retried task can never re-read files
    that the write is replacing.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def keep_columns(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a fresh Parquet folder and return a frame that reads it back.

    For frames with many rows that several steps read: columns take far less room than the whole rows of
    :func:`cut_lineage`, and each step reads only those that it needs.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so a path can be handed to the local file system."""
    return path[5:] if path.startswith("file:") else path


def _hadoop(spark: SparkSession, path: str):
    """A path and its file system, through Hadoop so that any cluster file system works."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    hadoop_path, fs = _hadoop(spark, path)
    return bool(fs.exists(hadoop_path))


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller wrote itself in this run."""
    hadoop_path, fs = _hadoop(spark, path)
    fs.delete(hadoop_path, True)


__all__ = ["delete_folder", "build_session", "shared_dir", "new_run_dir", "cut_lineage", "keep_columns", "local_path", "path_exists"]
