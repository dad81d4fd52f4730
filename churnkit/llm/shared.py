"""Tables and files in the folder that the driver and all executors share."""

from __future__ import annotations

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from churnkit.session import work_dir


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``<data_dir>/<name>.parquet``, a file or a folder of part files."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def materialise(df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` to a fresh shared folder and read it back.

    Later steps read the files, so they neither recompute ``df`` nor depend on the executors
    that computed it. ``compression`` defaults to the session's codec for Parquet.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


def one_per_task(files: DataFrame) -> DataFrame:
    """A list of files dealt out so that each is read by a task of its own.

    The list is tiny, whatever the files hold, so adaptive execution would else merge it into one
    task; it leaves a stated number of partitions alone.
    """
    return files.repartition(max(files.count(), 1))


def shared_files(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder named by URI or path, and the folder's path in it."""
    if folder.startswith("file:/"):
        return fs.LocalFileSystem(), "/" + folder[len("file:"):].lstrip("/")
    return fs.FileSystem.from_uri(folder)
