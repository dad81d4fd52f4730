"""Running word counts over text lines read as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.operators.text import words
from churnkit.streaming.common import (

    parquet_stream,
    read_batches,
    run_to_end,
    write_batch,
)

COUNT_SCHEMA = "word string, count bigint"


def word_count_stream(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                      file_glob: str = "*.parquet",
                      max_files_per_trigger: int | None = None) -> None:
    """Count words with the counts kept in the streaming state store.

    In update mode every micro-batch emits the new totals of the words it saw, written under the
    batch id. Counts only grow, so the final count of a word is its largest emitted total.
    """
    stream = parquet_stream(spark, source_dir, file_glob, max_files_per_trigger)
    counts = words(stream).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    query = (counts.writeStream.outputMode("update")
             .foreachBatch(lambda df, bid: write_batch(df, table_dir, bid))
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    run_to_end(query)


def word_count_table(spark: SparkSession, table_dir: str) -> DataFrame:
    updates = read_batches(spark, table_dir, COUNT_SCHEMA)
    return updates.groupBy("word").agg(F.max("count").alias("count"))


