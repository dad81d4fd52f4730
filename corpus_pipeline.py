"""From raw documents to packed training sequences, stage by stage.

Every stage takes the session, the documents that the stage before it kept, and the folder of the
tables; its result is written as Parquet and read again as the next stage's documents. All but
the last return documents with their own columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnkit.llm.decontaminate import drop_contaminated
from churnkit.llm.jobs import LABEL_CATEGORIES, label_categories
from churnkit.llm.packing import pack_documents
from churnkit.llm.quality_rules import drop_low_quality
from churnkit.llm.shared import materialise, read
from churnkit.llm.similarity_join import drop_near_duplicates
from churnkit.llm.toxicity import drop_toxic


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the classifier chain does not find toxic."""
    return drop_toxic(docs, label_categories(read(spark, data_dir, "labels")), LABEL_CATEGORIES, "toxic")


def of_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the base test and the learned quality rules."""
    return drop_low_quality(docs, read(spark, data_dir, "labels"))


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate class."""
    return drop_near_duplicates(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that repeat no ten words in a row of a benchmark item."""
    return drop_contaminated(docs, read(spark, data_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of every document in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("quality_rules", of_quality),
    ("ngram_jaccard_join", one_of_each),
    ("benchmark_decontamination", without_benchmarks),
    ("best_fit_packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, data_dir), name)
    return docs
