"""Session-level helpers: table paths and shared work folders.

Jobs that write intermediate folders (LibSVM exports, saved models, stream state) put them
under the folder named by ``spark.checkpoint.dir``, which on a cluster is a shared file system
that survives the loss of any executor. A job never picks a machine-local folder on a cluster;
only a local-mode session without the setting gets a fresh local scratch folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``, a file or a folder of part files."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session, setting one only in local mode."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder of the cluster"
            )
        root = tempfile.mkdtemp(prefix="churnkit-ckpt-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder path (not yet created) under the checkpoint root for one job run."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/churnkit-{name}-{uuid.uuid4().hex[:12]}"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in whatever store the path names."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def small_result(result: DataFrame, *cached: DataFrame) -> DataFrame:
    """Compute a result of a few rows, such as a report, and release the data cached for it."""
    rows = result.collect()
    for data in cached:
        data.unpersist()
    return result.sparkSession.createDataFrame(rows, result.schema)
