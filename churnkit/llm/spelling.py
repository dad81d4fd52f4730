"""Spelling variants of a corpus's words, found among their permuterm rotations.

Every word is closed by a terminator and rotated. A rotation that starts behind a character and
ends in it is filed under all but that character: words with another character in its place, or
with none, are filed under the same rest. Sorted by that rest, the words one edit apart stand next
to each other; a group holds at most one word per character of the alphabet (and one without),
however frequent its words are.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnkit.llm.shared import materialise

LETTERS = r"a-zÀ-ÿ"
#: Closes a word; no word holds it.
TERMINATOR = "$"

# What a group member is: the word as it is, or a word rotated to end in the character left out.
# Leaving out either of two equal neighbours gives the same word, so only the first one counts as
# an insertion or deletion; the other still takes part in replacements.
_WHOLE, _FIRST, _REPEATED = 0, 1, 2


def count_words(docs: DataFrame, least_length: int = 6, least_count: int = 5) -> DataFrame:
    """word and n: runs of letters in ``text``, A-Z in lower case, with how often they occur.

    Shorter and rarer words are left out. A null text has no words; a repeated row counts again.
    """
    words = re.compile(f"[{LETTERS}]{{{least_length},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter[str] = Counter()
            for text in batch.column(0):
                found.update(words.findall((text.as_py() or b"").lower().decode(errors="replace")))
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array(found.values(), pa.int64())], names=["word", "n"])

    counts = docs.select(F.col("text").cast("binary")).mapInArrow(count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def rotations(words: DataFrame) -> DataFrame:
    """rest, word, n and kind: every rotation of every word, filed under what an edit leaves."""
    word, length = F.col("word"), F.length("word")

    def rotated(start: Column, left_out: int) -> Column:
        return F.concat(F.substring(word, start + left_out + 1, length), F.lit(TERMINATOR), F.substring(word, F.lit(1), start))

    def edited(start: Column) -> Column:
        same = (start > 0) & (F.substring(word, start, F.lit(1)) == F.substring(word, start + 1, F.lit(1)))
        return F.struct(rotated(start, 1).alias("rest"), F.when(same, _REPEATED).otherwise(_FIRST).alias("kind"))

    whole = lambda start: F.struct(rotated(start, 0).alias("rest"), F.lit(_WHOLE).alias("kind"))
    every = F.concat(F.transform(F.sequence(F.lit(0), length - 1), edited), F.transform(F.sequence(F.lit(0), length), whole))
    return words.select("word", "n", F.inline(every))


def near_words(words: DataFrame) -> DataFrame:
    """word, n_near and best (n, word) for the words of ``words`` (word, n) that have a near one.

    Words are near if one inserted, deleted or replaced character makes them equal. The best near
    word is the most frequent one, the first in code-point order among equals.
    """
    member = F.struct((-F.col("n")).alias("rank"), "word", "kind")
    groups = rotations(words).groupBy("rest").agg(F.array_sort(F.collect_list(member)).alias("members")).where(F.size("members") > 1)
    groups = groups.select(
        "members",
        F.filter("members", lambda m: m["kind"] != _WHOLE).alias("edited"),
        F.filter("members", lambda m: m["kind"] == _FIRST).alias("first"),
    )

    def scan(m: Column) -> Column:
        near = F.when(m["kind"] == _WHOLE, F.col("first")).when(m["kind"] == _FIRST, F.col("members")).otherwise(F.col("edited"))
        own = (m["kind"] != _WHOLE).cast("int")  # an edited word stands in its own list of near ones
        best = F.when((own == 1) & (near[0]["word"] == m["word"]), F.get(near, F.lit(1))).otherwise(F.get(near, F.lit(0)))
        return F.struct(m["word"].alias("word"), (F.size(near) - own).alias("near"), F.struct(best["rank"].alias("rank"), best["word"].alias("word")).alias("best"))

    found = groups.select(F.inline(F.transform("members", scan))).where("near > 0")
    return found.groupBy("word").agg(F.sum("near").alias("n_near"), F.min("best").alias("best")).select(
        "word", "n_near", F.struct((-F.col("best.rank")).alias("n"), F.col("best.word").alias("word")).alias("best")
    )


def follow_forms(forms: DataFrame) -> DataFrame:
    """word and root for ``forms`` (word, form): the last word reached from form to form.

    Every step halves what is left of the way, and forms grow more frequent by a factor, so a few
    steps do.
    """
    roots = materialise(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        joined = roots.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved"))
        joined = materialise(joined, "word-roots")
        roots = joined.drop("moved")
        if not joined.where("moved").take(1):
            return roots


def spelling_variants(docs: DataFrame, least_length: int = 6, least_count: int = 5, times: int = 5) -> DataFrame:
    """Group the words of ``docs`` (text) with the frequent words that they are variants of.

    Returns a row per word: word, form, root, n, n_near and form_n. A word's form is its most
    frequent near word, if that occurs at least ``times`` as often; its root is where following
    forms ends. A word without a form is its own root. No texts or no such words give no rows.
    """
    words = materialise(count_words(docs, least_length, least_count), "word-counts")
    near = words.join(near_words(words), "word", "left")
    taken = F.col("best.n") >= times * F.col("n")
    near = materialise(near.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(taken, F.col("best.word")).alias("form"), F.when(taken, F.col("best.n")).alias("form_n"),
    ), "near-words")
    roots = follow_forms(near.where("form is not null"))
    return near.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
