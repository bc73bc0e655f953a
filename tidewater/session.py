"""Session helpers: a sensible local session and shared-folder lookups."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC wall clock (delivery names and run times
# carry no zone), adaptive execution for skew and small-partition coalescing,
# and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def local_session(app_name: str = "tidewater", cores: str = "*",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A local session with the settings the jobs expect (for tests and tools)."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared scratch folder.

    Jobs that must write intermediate data (checkpoints, staged exports,
    run folders) put it below ``spark.checkpoint.dir`` so every executor
    sees it and a lost executor does not lose it. When the session names no
    checkpoint folder, a folder below the SQL warehouse (where the cluster's
    tables live) is used and registered as the checkpoint folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        path = f"{warehouse.rstrip('/')}/_scratch"
    return ensure_checkpoint_dir(spark, path)


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's ``spark.checkpoint.dir``; set ``fallback`` only when unset."""
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        current = fallback
        try:
            spark.conf.set("spark.checkpoint.dir", fallback)
        except Exception:
            # Core settings may be read-only at runtime; the context setting below suffices.
            pass
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(current)
    return current.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder name below the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_dir(spark: SparkSession, purpose: str) -> Iterator[str]:
    """A work folder that is removed at the end of the block, also after an error."""
    path = new_work_dir(spark, purpose)
    try:
        yield path
    finally:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def delete_at_exit(spark: SparkSession, path: str) -> None:
    """Have a folder that this session made deleted when its JVM ends."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(folder)


def stored(df: DataFrame, purpose: str = "metadata") -> DataFrame:
    """Compute ``df`` once, as a table below the shared folder, and read it back.

    Meant for listings, headers and layouts that several jobs join to large tables. Spark then knows
    their true size (the files are neither compressed nor dictionary-encoded) and broadcasts them only
    below ``spark.sql.autoBroadcastJoinThreshold``. The table is deleted when the session's JVM ends.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.option("compression", "uncompressed").option("parquet.enable.dictionary", "false").parquet(path)
    delete_at_exit(df.sparkSession, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_lanes(task: Callable, items: Iterable, lanes: int = 5) -> list:
    """The results of ``task`` for each item, from a few driver threads at once.

    Meant for independent Spark jobs, such as those of several tables: small ones then don't wait for
    large ones, and executors stay busy while the driver commits files.
    """
    with ThreadPoolExecutor(max_workers=max(1, lanes)) as pool:
        return list(pool.map(task, items))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any storage that Spark can reach."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder)


def open_file(path: str) -> pa.NativeFile:
    """Open a file that Spark has listed, for reading at any place, on every storage that pyarrow knows."""
    uri = path if "://" in path else "file://" + path.removeprefix("file:")
    filesystem, inner = FileSystem.from_uri(quote(uri, safe=":/@"))
    return filesystem.open_input_file(inner)


def local_path(path: str) -> str:
    """Turn a ``file:`` URI into a path that Python file APIs can open.

    Paths of other storage raise an error: Python would take them for relative local ones.
    """
    if path.startswith("file://"):
        path = path[len("file://"):]
    elif path.startswith("file:"):
        path = path[len("file:"):]
    elif "://" in path:
        raise ValueError(f"not a local or mounted path: {path}")
    from urllib.parse import unquote
    return os.path.normpath(unquote(path))


def sized_conf(input_bytes: int, cores: int, target_partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Partition settings for a job reading ``input_bytes`` on ``cores`` executor cores.

    File splits and shuffle partitions aim at ``target_partition_bytes`` each,
    so a task's share fits in executor memory and spills little; the shuffle
    partition count is at least twice the core count (every core busy, with
    slack for stragglers) and adaptive execution coalesces partitions that
    turn out small and splits skewed ones.
    """
    partitions = max(2 * cores, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * target_partition_bytes),
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
    }
