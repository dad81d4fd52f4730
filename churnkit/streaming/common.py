"""Shared pieces of the streaming jobs: sources, batch-keyed sinks and final tables."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from churnkit.session import path_exists

BATCH_COL = "batch_id"


def parquet_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``folder`` matching ``file_glob``, with a fixed schema."""
    schema = spark.read.option("pathGlobFilter", file_glob).parquet(folder).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def write_batch(df: DataFrame, table_dir: str, batch_id: int) -> None:
    """Write the output of one micro-batch exactly once.

    A replay of a batch whose output was committed (its folder holds Spark's ``_SUCCESS``
    marker) writes nothing. An attempt that failed before committing left only a hidden
    ``_temporary`` folder, which readers ignore, so the replay appends the batch afresh.
    Nothing is ever deleted.
    """
    path = os.path.join(table_dir, f"{BATCH_COL}={batch_id}")
    if path_exists(df.sparkSession, os.path.join(path, "_SUCCESS")):
        return
    df.write.mode("append").parquet(path)


def table_exists(spark: SparkSession, table_dir: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(table_dir)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and len(fs.listStatus(hadoop_path)) > 0


def read_batches(spark: SparkSession, table_dir: str, schema: str) -> DataFrame:
    """Every batch written so far, with its batch id; empty before the first batch."""
    if not table_exists(spark, table_dir):
        return spark.createDataFrame([], f"{schema}, {BATCH_COL} bigint")
    return spark.read.parquet(table_dir)


def latest_per_key(updates: DataFrame, key: str) -> DataFrame:
    """Keep, per key, the row written by the latest batch."""
    cols = [c for c in updates.columns if c not in (key, BATCH_COL)]
    return updates.groupBy(key).agg(
        F.max_by(F.struct(*cols), F.col(BATCH_COL)).alias("r")
    ).select(key, "r.*")


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def table_versions(spark: SparkSession, table_dir: str) -> list[str]:
    """Folders of the complete versions of a table, oldest first."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(table_dir)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        return []
    names = sorted(f.getPath().getName() for f in fs.listStatus(hadoop_path))
    folders = [os.path.join(table_dir, n) for n in names if n.startswith("version-")]
    return [f for f in folders if path_exists(spark, os.path.join(f, "_SUCCESS"))]


def read_versioned(spark: SparkSession, table_dir: str, schema: str) -> DataFrame:
    """The newest complete version of a table; empty before the first."""
    versions = table_versions(spark, table_dir)
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(versions[-1])


def merge_batch(batch: DataFrame, batch_id: int, table_dir: str, schema: str,
                merge: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
    """Merge a micro-batch into a table, whose next version is ``merge(table, batch)``.

    Each attempt writes a folder of its own and counts only once complete, so a reader never sees
    half a table, and a batch that is replayed after its version was written changes nothing. A
    version is the whole table; older ones stay until the table's owner removes them.
    """
    spark = batch.sparkSession
    number = f"version-{batch_id:012d}"
    if any(os.path.basename(v) >= number for v in table_versions(spark, table_dir)):
        return
    merged = merge(read_versioned(spark, table_dir, schema), batch)
    merged.write.parquet(os.path.join(table_dir, f"{number}-{uuid.uuid4().hex[:8]}"))
