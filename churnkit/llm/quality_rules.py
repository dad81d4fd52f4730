"""Quality rules: decision lists learned from labelled statistics of texts.

A rule is a conjunction of thresholds on a text's statistics. Rules are grown one after another
on the documents that no earlier rule covers (sequential covering): each step adds the threshold
that best separates bad documents from good ones, then conditions that do not hold up on other
labelled documents are pruned. The list becomes one conditional SQL expression.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnkit.llm.expressions import BLANKS, count_of, labelled_sample, with_value
from churnkit.llm.shared import materialise

SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WINDOW = 8
#: What rules may test.
FEATURES = [
    "symbols_per_word", "marks_per_word", "word_length", "capital_share",
    "repeated_share", "duplicate_line_share", "distinct_word_share", "n_words",
]
#: Labelled documents that rules are learned from, at most.
MAX_LABELLED = 20_000


def repeated_words(words: Column) -> Column:
    """How many words lie in windows of eight words that occur at least twice in ``words``."""

    def covered(windows: Column) -> Column:
        rows = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))

        def count(ordered: Column) -> Column:
            same = lambda w, i: F.coalesce(F.get(ordered, i)["hash"] == w["hash"], F.lit(False))
            repeated = F.filter(ordered, lambda w, i: same(w, i - 1) | same(w, i + 1))
            starts = F.sort_array(F.transform(repeated, lambda w: w["at"]))
            begin = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
            add = lambda sum_, at: F.struct(
                (sum_["n"] + at + WINDOW - F.greatest(sum_["end"], at)).alias("n"), (at + WINDOW).alias("end")
            )
            return F.aggregate(starts, begin, add, lambda sum_: sum_["n"])

        unique = F.size(F.array_distinct(windows)) == F.size(windows)
        return F.when(unique, 0).otherwise(with_value(rows, count))

    windows = lambda hashes: F.transform(
        F.sequence(F.lit(1), F.size(hashes) - WINDOW + 1), lambda i: F.xxhash64(F.slice(hashes, i, WINDOW))
    )
    several = lambda hashes: F.when(F.size(hashes) > WINDOW, with_value(windows(hashes), covered)).otherwise(0)
    return with_value(F.transform(words, lambda w: F.xxhash64(w)), several)


def text_statistics(text: Column) -> Column:
    """A struct of counts and shares of one text; a null text is empty.

    n_words, word_chars, n_symbols, n_dup_lines (lines with a word that equal an earlier line),
    n_repeat_words, and the columns of ``FEATURES``, which are 0 for a text without words.
    """

    def of_words(text: Column, words: Column) -> Column:
        with_words = lambda line: F.btrim(line, F.lit(BLANKS)) != ""
        lines = F.filter(F.split(text, "\n"), with_words)
        counts = F.struct(
            F.when(F.btrim(text, F.lit(BLANKS)) == "", 0).otherwise(F.size(words)).cast("long").alias("n_words"),
            F.length(F.translate(text, BLANKS, "")).cast("long").alias("word_chars"),
            count_of(text, SYMBOLS).cast("long").alias("n_symbols"),
            with_value(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            repeated_words(words).cast("long").alias("n_repeat_words"),
            F.size(lines).alias("n_lines"),
            F.size(F.array_distinct(words)).alias("n_distinct"),
            count_of(text, CAPITALS).alias("n_capitals"),
            count_of(text, "!?").alias("n_marks"),
        )
        share = lambda part, whole: F.coalesce(F.try_divide(part, whole), F.lit(0.0))
        return with_value(counts, lambda c: F.struct(
            *(c[k].alias(k) for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
            share(c["n_symbols"], c["n_words"]).alias("symbols_per_word"),
            share(c["n_marks"], c["n_words"]).alias("marks_per_word"),
            share(c["word_chars"], c["n_words"]).alias("word_length"),
            share(c["n_capitals"], c["word_chars"]).alias("capital_share"),
            share(c["n_repeat_words"], c["n_words"]).alias("repeated_share"),
            share(c["n_dup_lines"], c["n_lines"]).alias("duplicate_line_share"),
            share(c["n_distinct"], c["n_words"]).alias("distinct_word_share"),
        ))

    split = lambda text: with_value(
        F.split(F.btrim(text, F.lit(BLANKS)), "[ \\t\\n\\x0B\\f\\r]+"), lambda words: of_words(text, words)
    )
    return with_value(F.coalesce(text, F.lit("")), split)


def base_failed(statistics: Column) -> Column:
    """Too short, or more than 30 % of the words in repeated windows."""
    few = statistics["n_words"] < 20
    return few | (100 * statistics["n_repeat_words"] > 30 * statistics["n_words"])


#: Statistics of labelled documents by name, a value per document.
Rows = dict[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    cut: float

    def holds(self, row: Column | Rows) -> Column | np.ndarray:
        return row[self.feature] > self.cut if self.above else row[self.feature] <= self.cut


Rule = list[Condition]


def rule_holds(rule: Rule, row: Column | Rows) -> Column | np.ndarray:
    return reduce(lambda a, b: a & b, (c.holds(row) for c in rule))


def keeps(rules: list[Rule], row: Column) -> Column:
    """The decision list as one expression: the first rule that holds rejects, else keep."""
    verdict = F.when(F.lit(False), True)
    for rule in rules:
        verdict = verdict.when(rule_holds(rule, row), False)
    return verdict.otherwise(True)


def _best_condition(rows: Rows, bad: np.ndarray) -> Condition | None:
    """The condition with the highest information gain for bad rows, of all that tell rows apart."""
    best, gain = None, 0.0
    for feature in FEATURES:
        order = np.argsort(rows[feature])
        values, bad_low = rows[feature][order], np.cumsum(bad[order])
        ends = np.flatnonzero(values[1:] > values[:-1])
        if not len(ends) or not bad_low[-1]:
            continue
        share = bad_low[-1] / len(values)
        low, n_low = bad_low[ends], ends + 1
        for above, hits, n in ((False, low, n_low), (True, bad_low[-1] - low, len(values) - n_low)):
            now = hits * np.log2(np.maximum(hits, 1) / n / share)
            at = int(now.argmax())
            if now[at] > gain:
                best, gain = Condition(feature, above, float(values[ends[at]] + values[ends[at] + 1]) / 2), now[at]
    return best


def learn_rules(
    labelled: DataFrame, max_conditions: int = 3, min_precision: float = 0.9, min_covered: int = 5
) -> list[Rule]:
    """Learn rules that find bad documents from rows of ``s`` (statistics) and ``bad`` (0 or 1).

    ``labelled`` is a sample that fits in memory. It also has ``grow``: true rows grow rules, the
    others prune them. A rule is kept if it covers ``min_covered`` bad documents of the others with
    ``min_precision``. The growing rows of a rule that fails are set aside until one is kept, so
    that the search goes on with other faults until none is left. Without bad documents there are no rules.
    """
    table = labelled.select("bad", "grow", *(F.col("s")[f].cast("double").alias(f) for f in FEATURES)).toArrow()
    columns = {c: table.column(c).to_numpy() for c in table.column_names}
    pick = lambda rows, where: {c: v[where] for c, v in rows.items()}
    growing, others = pick(columns, columns["grow"]), pick(columns, ~columns["grow"])
    rules: list[Rule] = []
    left = growing
    while True:
        rule: Rule = []
        rows = left
        while len(rule) < max_conditions and (condition := _best_condition(rows, rows["bad"])):
            rule.append(condition)
            rows = pick(rows, condition.holds(rows))
        if not rule or not len(rows["bad"]):
            break
        worth = {}
        for k in range(1, len(rule) + 1):
            held = others["bad"][rule_holds(rule[:k], others)]
            worth[k] = int(held.sum()), len(held)
        k = max(worth, key=lambda k: ((2 * worth[k][0] - worth[k][1]) / max(worth[k][1], 1), worth[k][0]))
        bad, n = worth[k]
        if bad < min_covered or bad < min_precision * n:
            left = pick(left, ~rule_holds(rule, left))
            continue
        rules.append(rule[:k])
        growing, others = (pick(rows, ~rule_holds(rule[:k], rows)) for rows in (growing, others))
        left = growing
    return rules


def rules_from_labels(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> list[Rule]:
    """Rules for ``docs`` (doc_id, text) from ``labels`` (doc_id, quality: 0 is bad).

    At most ``max_labelled`` labelled documents are used, of those that pass the base test.
    """
    sample = labelled_sample(docs, labels, ["quality"], max_labelled)
    rows = sample.select(
        text_statistics(F.col("text")).alias("s"),
        (F.col("quality") == 0).cast("long").alias("bad"),
        (F.pmod(F.xxhash64("doc_id", F.lit("grow")), F.lit(3)) > 0).alias("grow"),
    )
    kept = materialise(rows, "labelled-statistics")
    return learn_rules(kept.where(~base_failed(F.col("s"))))


def judged_statistics(text: Column, rules: list[Rule]) -> Column:
    """The statistics of a text with ``base_failed`` and ``kept``."""
    return with_value(text_statistics(text), lambda s: F.struct(
        s.alias("statistics"), base_failed(s).alias("base_failed"), (~base_failed(s) & keeps(rules, s)).alias("kept")
    ))


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents that fail the base test or a learned rule."""
    return docs.where(judged_statistics(F.col("text"), rules_from_labels(docs, labels))["kept"])
