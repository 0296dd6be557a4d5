"""Session and workspace helpers.

Jobs never pick their own scratch location on a cluster.  Checkpoints go below the
shared folder named by ``spark.checkpoint.dir``.  State that later sessions must find
(fitted models, manifests, stream progress) goes below ``spark.staylens.state.dir``, or
else below ``spark.checkpoint.dir`` as configured.  Only with a local master may both be
unset; a private temporary folder then serves the one process.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

STATE_DIR_KEY = "spark.staylens.state.dir"

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "staylens", driver_memory: str = "8g",
                  state_dir: str | None = None) -> SparkSession:
    """A session with the settings the jobs are tuned for (tests, local runs)."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.driver.memory", driver_memory)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if state_dir:
        builder = builder.config(STATE_DIR_KEY, state_dir)
    return builder.getOrCreate()


_process_scratch: dict[str, str] = {}


def _local_scratch(spark: SparkSession, setting: str) -> str:
    """One temporary folder per process; an error on a cluster, where nothing else could read it."""
    master = spark.sparkContext.master
    if master != "local" and not master.startswith("local["):
        raise RuntimeError(f"set {setting} to a folder that all executors share")
    if "path" not in _process_scratch:
        _process_scratch["path"] = tempfile.mkdtemp(prefix="staylens-")
    return _process_scratch["path"]


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up if it is unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    sc.setCheckpointDir(configured or _local_scratch(spark, "spark.checkpoint.dir"))
    return sc.getCheckpointDir()


def workspace(spark: SparkSession, name: str) -> str:
    """The folder of one job's durable state: the same path in every session with these settings."""
    root = (spark.conf.get(STATE_DIR_KEY, None)
            or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
            or _local_scratch(spark, STATE_DIR_KEY))
    return f"{root.rstrip('/')}/staylens/{name}"


def _store(spark: SparkSession, path: str):
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in any store Spark reads; storage errors are raised."""
    store, place = _store(spark, path)
    return store.exists(place)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path is a folder, such as a table of part files."""
    store, place = _store(spark, path)
    return store.exists(place) and store.getFileStatus(place).isDirectory()


def data_key(data_dir: str) -> str:
    """Stable short name of an input folder, for its durable state."""
    place = data_dir if "://" in data_dir else os.path.abspath(data_dir)
    return hashlib.sha1(place.encode()).hexdigest()[:16]


def save_table(df: DataFrame, data_dir: str, name: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Writes a result of the tables in ``data_dir`` for other jobs, and reads it back.

    Each call adds a version; earlier ones stay until their owner removes them.
    """
    version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    path = f"{workspace(df.sparkSession, 'tables')}/{data_key(data_dir)}/{name}/{version}"
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


def saved_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame | None:
    """The newest complete version that ``save_table`` wrote, if there is one."""
    root = f"{workspace(spark, 'tables')}/{data_key(data_dir)}/{name}"
    if not path_exists(spark, root):
        return None
    store, place = _store(spark, root)
    versions = sorted((f.getPath().getName() for f in store.listStatus(place)), reverse=True)
    complete = (f"{root}/{v}" for v in versions if path_exists(spark, f"{root}/{v}/_SUCCESS"))
    newest = next(complete, None)
    return spark.read.parquet(newest) if newest else None


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint: survives executor loss, unlike a local checkpoint."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def written(df: DataFrame) -> DataFrame:
    """The rows, read back from a new Parquet table in the checkpoint folder: shorter than a checkpoint."""
    path = f"{checkpoint_root(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
