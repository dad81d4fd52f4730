"""Corpus jobs over a data folder: each applies one operator to its whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.llm.collocations import find_collocations
from churnkit.llm.context_tree import score_texts
from churnkit.llm.decontaminate import find_benchmark_text
from churnkit.llm.html_text import extract_main_text, train_block_tree
from churnkit.llm.packing import pack_documents
from churnkit.llm.quality_rules import judged_statistics, rules_from_labels
from churnkit.llm.sequence_files import read_documents, write_sequences
from churnkit.llm.shared import read
from churnkit.llm.similarity_join import join_similar
from churnkit.llm.toxicity import chain_probabilities, train_chain
from churnkit.llm.url_filter import RULES, judge_urls, labelled_urls, train_url_model
from churnkit.session import work_dir


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that repeat ten words in a row of a benchmark item."""
    hits = find_benchmark_text(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    ids = F.array_join(F.array_sort(F.transform("item_ids", lambda i: i.cast("string"))), ",")
    hit_words = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return hits.select(
        "doc_id",
        "n_words",
        hit_words.alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(ids, 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
        "spans",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document in training sequences of 4,096 ids."""
    return pack_documents(read(spark, data_dir, "documents"))


def sequence_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token sequences in Arrow files, and list what the files hold."""
    folder = work_dir(spark, "sequences")
    return read_documents(write_sequences(read(spark, data_dir, "documents"), folder), folder)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of every document and whether the learned quality rules keep it."""
    docs = read(spark, data_dir, "documents")
    rules = rules_from_labels(docs, read(spark, data_dir, "labels"))
    judged = docs.select("doc_id", judged_statistics(F.col("text"), rules).alias("j"))
    base = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *(F.col(f"j.statistics.{c}") for c in base), "j.base_failed", "j.kept")


#: What the labels table judges, in the order of the chain: low quality, then toxicity.
LABEL_CATEGORIES = ["low_quality", "toxic"]


def label_categories(labels: DataFrame) -> DataFrame:
    """The labels table with a 0/1 column per category."""
    return labels.select("doc_id", (F.col("quality") == 0).cast("int").alias("low_quality"), F.col("toxic"))


def toxicity_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of each category for every document, and whether it is toxic."""
    docs = read(spark, data_dir, "documents")
    chain = train_chain(docs, label_categories(read(spark, data_dir, "labels")), LABEL_CATEGORIES)
    scored = docs.select("doc_id", chain_probabilities(F.col("text"), chain).alias("p"))
    return scored.select("doc_id", (F.col("p.toxic") > 0.5).alias("toxic"), F.col("p.toxic").alias("p_toxic"), F.col("p.low_quality").alias("p_low_quality"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page's URL, by rule or else by its spelling."""
    return judge_urls(read(spark, data_dir, "pages"), train_url_model(labelled_urls(spark)), RULES)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    texts = extract_main_text(read(spark, data_dir, "pages"), train_block_tree(spark))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class and number of similar documents of every document."""
    return join_similar(read(spark, data_dir, "documents"))


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under the context-tree model."""
    return score_texts(read(spark, data_dir, "documents"))


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two and three words of every language."""
    return find_collocations(read(spark, data_dir, "documents"))
