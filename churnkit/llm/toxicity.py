"""Toxicity by classifier chains: each category's model also sees the earlier probabilities.

The features are the presence of words that mark a category among labelled documents. While
training, a later model gets out-of-fold probabilities of the earlier categories, so that it
learns from predictions as good as those it will meet. The fitted chain is a SQL expression.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import log

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnkit.llm.expressions import labelled_sample, with_value
from churnkit.llm.shared import materialise

#: Labelled documents that the chain is trained on, at most.
MAX_LABELLED = 20_000
FOLDS = 3
#: Chi-square statistic with one degree of freedom that chance exceeds once in a million words.
MIN_CHI_SQUARE = 24.0


@dataclass(frozen=True)
class LinearModel:
    """Logistic model of one category: weights of words, then of the earlier probabilities."""

    category: str
    intercept: float
    words: dict[str, float]
    earlier: list[float]


def distinct_words(text: Column) -> Column:
    """Lower-cased words of letters and digits, each once; an empty string may be among them."""
    return F.array_distinct(F.split(F.lower(F.coalesce(text, F.lit(""))), "[^\\p{L}\\p{M}\\p{N}]+"))


def marking_words(rows: DataFrame, category: str) -> list[str]:
    """All words that rows of a category hold more often than others beyond chance."""
    n, positive = rows.agg(F.count("*"), F.sum(category)).first()
    if not positive or positive == n:
        return []
    words = rows.select(F.explode("words").alias("word"), category).where("word != ''")
    counts = words.groupBy("word").agg(F.count("*").alias("n"), F.sum(category).alias("hits"))
    expected = F.col("n") * positive / n
    spread = F.col("n") * (n - F.col("n")) / (n - 1) * (positive / n) * (1 - positive / n)
    strength = F.when(spread > 0, (F.col("hits") - expected) ** 2 / spread)
    marks = counts.where((F.col("hits") > 2 * expected) & (F.col("hits") >= 3)).withColumn("strength", strength)
    return [r[0] for r in marks.where(F.col("strength") >= MIN_CHI_SQUARE).select("word").collect()]


def train_chain(
    docs: DataFrame, labels: DataFrame, categories: list[str], max_labelled: int = MAX_LABELLED
) -> list[LinearModel]:
    """Train a chain over ``categories``, columns of ``labels`` that are 0 or 1.

    At most ``max_labelled`` labelled documents are used. If no word marks any category, or all
    labels of a category agree, its model answers with the share of positive labels.
    """
    sample = labelled_sample(docs, labels, categories, max_labelled)
    fold = F.pmod(F.xxhash64("doc_id", F.lit("fold")), F.lit(FOLDS)).alias("fold")
    rows = materialise(sample.select(fold, distinct_words(F.col("text")).alias("words"), *categories), "labelled-words")
    # A text copied often must not hide what marks the others, nor be missed itself: count both ways.
    texts = materialise(rows.groupBy("words").agg(*(F.avg(c).alias(c) for c in categories)), "labelled-texts")
    lexicon = sorted({w for c in categories for counted in (rows, texts) for w in marking_words(counted, c)})
    n, *positives = rows.agg(F.count("*"), *(F.sum(c) for c in categories)).first()
    if lexicon:
        rows = CountVectorizerModel.from_vocabulary(lexicon, "words", "present").setBinary(True).transform(rows)
    chain: list[LinearModel] = []
    for k, category in enumerate(categories):
        share = min(max((positives[k] or 0) / max(n, 1), 1e-9), 1 - 1e-9)
        if not lexicon or positives[k] in (0, n):
            chain.append(LinearModel(category, log(share / (1 - share)), {}, [0.0] * k))
            rows = rows.withColumn(f"p{k}", F.lit(share))
            continue
        inputs = VectorAssembler(inputCols=["present", *(f"p{j}" for j in range(k))], outputCol="features")
        together = inputs.transform(rows)
        regression = LogisticRegression(labelCol=category, regParam=1e-3, maxIter=25)
        model = regression.fit(together)
        weights = model.coefficients.toArray().tolist()
        chain.append(LinearModel(category, model.intercept, dict(zip(lexicon, weights, strict=False)), weights[len(lexicon):]))
        if k + 1 < len(categories):  # later models learn from predictions on unseen folds
            unseen = [
                regression.fit(together.where(F.col("fold") != f)).transform(together.where(F.col("fold") == f))
                for f in range(FOLDS)
            ]
            scored = reduce(DataFrame.unionByName, unseen).withColumn(f"p{k}", vector_to_array("probability")[1])
            rows = materialise(scored.drop("features", "probability", "rawPrediction", "prediction"), "fold-predictions")
    return chain


def chain_probabilities(text: Column, chain: list[LinearModel]) -> Column:
    """A struct with the probability of each category, in the order of the chain."""
    lexicon = sorted({w for model in chain for w in model.words})

    def score(present: Column) -> Column:
        return after([], present)

    def after(known: list[Column], present: Column) -> Column:
        """The struct, given the probabilities of the first categories."""
        if len(known) == len(chain):
            return F.struct(*(p.alias(m.category) for p, m in zip(known, chain, strict=True)))
        model = chain[len(known)]
        logit = F.lit(model.intercept)
        if model.words:
            weights = F.create_map(*(F.lit(x) for pair in model.words.items() for x in pair))
            logit = F.aggregate(present, logit, lambda sum_, word: sum_ + weights[word])
        for weight, probability in zip(model.earlier, known, strict=True):
            logit = logit + weight * probability
        return with_value(1 / (1 + F.exp(-logit)), lambda p: after([*known, p], present))

    words = F.array(*map(F.lit, lexicon)) if lexicon else F.array().cast("array<string>")
    return with_value(F.array_intersect(distinct_words(text), words), score)


def drop_toxic(docs: DataFrame, labels: DataFrame, categories: list[str], rejected: str, threshold: float = 0.5) -> DataFrame:
    """``docs`` without the documents whose probability of category ``rejected`` is too high."""
    chain = train_chain(docs, labels, categories)
    return docs.where(chain_probabilities(F.col("text"), chain)[rejected] <= threshold)
