"""Stored Parquet tables: existence checks, versioned folders and idempotent batch writes.

File-system calls go through Hadoop's ``FileSystem`` of the session, so the
same code works on a local folder, HDFS or an object store.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from fundlens.session import new_run_dir


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def read_parquet_or_none(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing was written there yet."""
    if not exists(spark, path):
        return None
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":  # a folder without data files
            raise
        return None


def store(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in the shared work folder and read back.

    Later readers prune columns and push filters down, and a lost executor
    recomputes nothing of what is stored.
    """
    path = f"{new_run_dir(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_version_name() -> str:
    """A folder name that sorts after every earlier one."""
    return f"v={int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def committed_versions(spark: SparkSession, root: str) -> list[str]:
    """Version folders under ``root`` whose write job committed (they hold ``_SUCCESS``)."""
    fs, p = _fs(spark, root.rstrip("/") + "/v=*/_SUCCESS")
    statuses = fs.globStatus(p)
    if statuses is None:
        return []
    return sorted(str(s.getPath().getParent().toString()) for s in statuses)


def latest_version(spark: SparkSession, root: str) -> str | None:
    versions = committed_versions(spark, root)
    return versions[-1] if versions else None


def write_version(df: DataFrame, root: str) -> str:
    """Write ``df`` as a new version under ``root``; readers switch only once it committed."""
    path = root.rstrip("/") + "/" + new_version_name()
    df.write.mode("errorifexists").parquet(path)
    return path


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch as partition ``batch_id=<n>``, replacing only that partition.

    A micro-batch that is run again after a failure overwrites its own earlier
    output instead of adding to it, so the table holds every batch exactly once.
    """
    from pyspark.sql import functions as F
    (df.withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))


def stream_path(path: str) -> str:
    """A path a file stream can watch: folders as they are, a single file as an exact glob."""
    import os
    if os.path.isfile(path):
        return path[:-1] + "[" + path[-1] + "]"
    return path


# --- Compacted batch logs -------------------------------------------------------------------
# A streaming aggregate in update mode writes each micro-batch's changed keys
# as partition ``batch_id=<n>``; the table is a log and a reader reduces it to
# the latest value per key.  Every few batches the sink also writes the
# reduced log as a snapshot under ``_snapshots/upto=<n>-<tag>`` (hidden from
# the log's own listing).  Readers reduce the latest committed snapshot
# together with the batches after it, so reading costs the state's size plus
# recent batches rather than the whole history.  Nothing is deleted: a retried
# compaction writes a fresh snapshot folder with the same content.

SNAPSHOTS = "_snapshots"


def latest_snapshot(spark: SparkSession, path: str) -> tuple[str, int] | None:
    """``(folder, last batch id)`` of the newest committed snapshot of the log at ``path``."""
    fs, p = _fs(spark, f"{path.rstrip('/')}/{SNAPSHOTS}/upto=*/_SUCCESS")
    statuses = fs.globStatus(p)
    if not statuses:
        return None
    folders = [str(s.getPath().getParent().toString()) for s in statuses]
    best = max(folders, key=lambda f: int(f.rsplit("upto=", 1)[1].split("-", 1)[0]))
    return best, int(best.rsplit("upto=", 1)[1].split("-", 1)[0])


def read_log(spark: SparkSession, path: str, reduce) -> DataFrame | None:
    """The log at ``path`` reduced by ``reduce`` (a function of a DataFrame without ``batch_id``)."""
    from pyspark.sql import functions as F
    batches = read_parquet_or_none(spark, path)
    snapshot = latest_snapshot(spark, path)
    if snapshot is None:
        return None if batches is None else reduce(batches.drop("batch_id"))
    folder, upto = snapshot
    state = spark.read.parquet(folder)
    if batches is not None:
        later = batches.filter(F.col("batch_id") > upto).drop("batch_id")
        state = state.unionByName(later.select(*state.columns))
    return reduce(state)


def write_batch_compacting(df: DataFrame, path: str, batch_id: int, reduce, every: int) -> None:
    """``write_batch``, then every ``every`` batches a snapshot of the reduced log."""
    write_batch(df, path, batch_id)
    if every and (batch_id + 1) % every == 0:
        spark = df.sparkSession
        state = read_log(spark, path, reduce)
        folder = f"{path.rstrip('/')}/{SNAPSHOTS}/upto={int(batch_id):012d}-{uuid.uuid4().hex[:8]}"
        state.write.mode("errorifexists").parquet(folder)
