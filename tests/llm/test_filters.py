"""Quality rules, toxicity, URL filter and text scores."""

import os
import re
import sys
import zlib
from collections import Counter
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from churnkit.llm import jobs
from churnkit.llm.context_tree import (
    DEPTH,
    WORD_PARTS,
    added_up,
    by_part,
    chunk_texts,
    closed_words,
    context_scores,
    count_words,
    numbered_words,
    score_texts,
    unpacked_words,
    word_contexts,
    word_totals,
)
from churnkit.llm.quality_rules import FEATURES, drop_low_quality, keeps, learn_rules, text_statistics
from churnkit.llm.toxicity import drop_toxic
from churnkit.llm.url_filter import RULES, host_and_path, judge_urls, labelled_urls, train_url_model
from tests.llm.texts import documents, made_up_texts


def test_text_statistics_match_a_plain_count(spark):
    rows = made_up_texts() + [(90, "a b c d e f g h i " * 4), (91, "same line\n\nsame line\n \nsame line ")]
    found = documents(spark, rows).select("doc_id", text_statistics(F.col("text")).alias("s")).collect()
    for (_, text), row in zip(rows, sorted(found), strict=True):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
        counts = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if counts[w] > 1 for j in range(8)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert tuple(row.s)[:5] == expected


@pytest.mark.parametrize(("job", "verdict", "label", "good"), [
    (jobs.quality_verdicts, "kept", "quality", 1),
    (jobs.toxicity_verdicts, "toxic", "is_toxic", 1),
])
def test_learned_filters_on_unseen_labels(spark, data_root, tmp_path, job, verdict, label, good):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    seen = F.col("doc_id") % 2 == 0
    labels.where(seen).write.parquet(f"{tmp_path}/labels.parquet")
    os.symlink(f"{folder}/documents.parquet", f"{tmp_path}/documents.parquet")
    unseen = labels.where(~seen).withColumnRenamed("toxic", "is_toxic")
    rows = job(spark, str(tmp_path)).join(unseen, "doc_id").select(verdict, label).collect()
    right = sum(bool(v) == (y == good) for v, y in rows) / len(rows)
    assert right > 0.95


def test_filters_without_labels_keep_clean_documents(spark):
    docs = documents(spark, made_up_texts())
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert drop_toxic(docs, none, ["toxic"], "toxic").count() == docs.count()
    kept = drop_low_quality(docs, none)
    assert kept.columns == docs.columns
    assert 0 < kept.count() < docs.count()


def test_a_copied_toxic_text_hides_no_other_toxic_words(spark):
    # All words are made up for the test; "vile" and "foul" stand for toxic ones.
    copied = " ".join(f"own{k}" for k in range(150))
    texts = [(k, f"plain text number{k} about things", 0) for k in range(400)]
    texts += [(1000 + k, f"{('vile', 'foul')[k % 2]} text number{k} about things", 1) for k in range(60)]
    texts += [(2000 + k, copied, 1) for k in range(100)]
    docs = documents(spark, [(k, text) for k, text, _ in texts])
    labels = spark.createDataFrame([(k, toxic) for k, _, toxic in texts], "doc_id long, toxic int")
    kept = {r.doc_id for r in drop_toxic(docs, labels, ["toxic"], "toxic").collect()}
    assert kept == set(range(400))


def test_rare_faults_get_rules_after_one_that_fails(spark):
    clean = dict.fromkeys(FEATURES, 0.0) | {"distinct_word_share": 1.0}
    rows = [(clean | {"n_words": float(100 + k % 50)}, 0, k % 3 > 0) for k in range(3000)]
    rows += [(clean | {"n_words": 120.0, "symbols_per_word": 0.2 + k / 1000}, 1, k % 3 > 0) for k in range(30)]
    # A mark of bad documents among the growing rows that the others do not bear out.
    rows += [(clean | {"n_words": 130.0, "word_length": 9.0}, int(grow), grow) for grow in (True, False) for _ in range(60)]
    schema = f"s struct<{', '.join(f'{f}: double' for f in FEATURES)}>, bad int, grow boolean"
    labelled = spark.createDataFrame([(tuple(s[f] for f in FEATURES), bad, grow) for s, bad, grow in rows], schema)
    kept = labelled.where(keeps(learn_rules(labelled), F.col("s")))
    assert kept.where("s.symbols_per_word > 0").count() == 0
    assert kept.where("bad = 0").count() == 3060


def test_urls_are_split_and_judged_by_the_longest_rule(spark):
    urls = {
        1: ("https://WWW.Example.org/es/1?x=/en/", "www.example.org", "/es/1", "example.org/es/", "block"),
        2: ("http://example.org/en/12#top", "example.org", "/en/12", "example.org/en/1", "block"),
        3: ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        4: ("http://a.com/de/", "a.com", "/de/", "com/de/", "block"),
        5: ("http://a.org", "a.org", "", None, None),
        6: ("a.org/es/", "", "", None, None),
        7: (None, "", "", None, None),
    }
    rows = spark.createDataFrame([(k, v[0], "x") for k, v in urls.items()], "page_id long, url string, host string")
    for row in judge_urls(rows, train_url_model(labelled_urls(spark)), RULES).collect():
        _, host, path, rule, verdict = urls[row.page_id]
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == verdict if verdict else row.verdict in ("allow", "block")
    assert rows.select(host_and_path(F.col("url")).alias("p")).where("p.host is null").count() == 0


def test_url_trees_recognise_unseen_sites(spark):
    labelled = labelled_urls(spark)
    held_out = F.col("url").rlike("mega|river|museum")  # of museums not even the ending is known
    model = train_url_model(labelled.where(~held_out))
    unseen = labelled.where(held_out).withColumn("page_id", F.monotonically_increasing_id())
    judged = judge_urls(unseen, model, []).join(unseen.select("page_id", "blocked"), "page_id")
    right = F.avg(((F.col("verdict") == "block") == (F.col("blocked") == 1)).cast("double"))
    assert all(r.right >= 0.95 for r in judged.groupBy("blocked").agg(right.alias("right")).collect())


def test_context_scores_match_the_recursive_definition(spark):
    words = {b"abab": 5, b"abba": 2, b"cab": 1, b"b": 9, b"\xc3\xa9a": 1, b"zz": 0}
    keys, at = word_contexts(list(words))
    counts = Counter()
    for key, word in zip(keys.tolist(), at, strict=True):
        counts[key] += list(words.values())[word]
    found = context_scores(spark.createDataFrame(list(counts.items()), "context long, n long")).collect()

    def split(key):
        return tuple(key >> 8 * k & 255 for k in range(DEPTH, 0, -1)), key & 255

    seen = [(*split(k), n) for k, n in counts.items()]

    def zeros_and_ones(context, node, level):
        own = [(s >> (7 - level) & 1, n) for c, s, n in seen if c[:len(context)] == context and 1 << level | s >> (8 - level) == node]
        return sum(n for b, n in own if not b), sum(n for b, n in own if b)

    def estimate(zeros, ones):
        chance, a, b = 1.0, 0, 0
        for bit in [0] * zeros + [1] * ones:
            chance *= ((b if bit else a) + 0.5) / (a + b + 1)
            a, b = a + (not bit), b + bit
        return chance

    @lru_cache(None)
    def weighted(context, node, level):
        own = estimate(*zeros_and_ones(context, node, level))
        if len(context) == DEPTH:
            return own
        below = {c[:len(context) + 1] for c, _, _ in seen if c[:len(context)] == context}
        return own / 2 + np.prod([weighted(c, node, level) for c in below]) / 2

    def chance(context, depth, node, level, bit):
        counted = zeros_and_ones(context[:depth], node, level)
        own = (counted[bit] + 0.5) / (sum(counted) + 1)
        if depth == DEPTH or not sum(zeros_and_ones(context[:depth + 1], node, level)):
            return own
        stop = estimate(*counted) / 2 / weighted(context[:depth], node, level)
        return stop * own + (1 - stop) * chance(context, depth + 1, node, level, bit)

    for row in found:
        context, letter = split(row.context)
        total = sum(np.log10(chance(context, 0, 1 << k | letter >> (8 - k), k, letter >> (7 - k) & 1)) for k in range(8))
        assert abs(row.score - total) < 1e-6


def test_scores_of_odd_texts(spark):
    rows = {r.doc_id: r for r in score_texts(documents(spark, made_up_texts())).collect()}
    assert len(rows) == len(made_up_texts())
    assert rows[43].n_tokens == 1  # null: the end alone
    assert rows[43].score == rows[44].score > rows[0].score
    assert all(np.isfinite(r.score) and r.n_known <= r.n_tokens for r in rows.values())
    assert score_texts(documents(spark, [])).count() == 0


def test_the_order_of_words_counts_in_scores(spark):
    """Made-up texts that always say "red fox" and "old owl"; the last two say both, and swap the words."""
    texts = ["red fox old owl " * (k % 7 + 1) for k in range(60)] + ["red fox old owl", "fox red owl old"]
    rows = {r.doc_id: r for r in score_texts(documents(spark, list(enumerate(texts)))).collect()}
    assert rows[60].base_score == pytest.approx(rows[61].base_score)
    assert rows[60].score > rows[61].score + 3


def test_contexts_run_on_to_the_next_word_but_not_to_the_next_text():
    keys, word = word_contexts([b"ab", b"c", b"defghi", b"j"], [0, 3])
    text = b"ab c defghi "
    expected = [bytes(DEPTH - min(k, DEPTH)) + text[max(k - DEPTH, 0):k] for k in range(len(text))] + [bytes(DEPTH), bytes(DEPTH - 1) + b"j"]
    assert [(k >> 8).to_bytes(DEPTH, "little") for k in keys.tolist()] == expected
    assert bytes(k & 255 for k in keys.tolist()) == text + b"j "
    assert word.tolist() == [0] * 3 + [1] * 2 + [2] * 7 + [3] * 2


def test_words_are_counted_over_all_chunks_in_packed_slices(spark):
    """Made-up texts in many small chunks, of which each moves a word once and gets back its count."""
    texts = [(k, " ".join(f"w{n}" for n in range(k % 50, 300 + k))) for k in range(60)]
    chunks = chunk_texts(documents(spark, texts), chunk_tokens=2000).cache()
    found = count_words(chunks.select("chunk", F.inline(F.arrays_zip("part", "part_words", "counts")))).toPandas()
    expected = Counter(w for k, text in texts if zlib.crc32(str(k).encode()) % 5 != 1 for w in [*text.split(), "\n"])
    assert found.n_distinct.sum() == len(expected) and chunks.count() > 5
    for row in chunks.collect():
        words = unpacked_words(row.words)
        totals = word_totals(words, found[found.chunk == row.chunk].to_dict("records"))
        assert totals.tolist() == [expected[w.decode()] for w in words]


def test_words_of_texts_are_handled_together():
    """Chunks have millions of words, so none may take a Python call of its own."""
    words = [b"w%d" % (k % 700) for k in range(5000)]
    texts, calls = [b" ".join(words[k:k + 50]) for k in range(0, 5000, 50)], []
    sys.setprofile(lambda *event: calls.append(event[1]))
    try:
        numbers, distinct = numbered_words(texts)
        order, parts, begins = by_part(distinct)
        keys, word = word_contexts(texts, range(0, 5000, 50))
    finally:
        sys.setprofile(None)
    assert len(calls) < len(distinct)
    assert [distinct[n] for n in numbers] == words and len(distinct) == 700
    part_of_each = np.repeat(parts, np.diff(begins, append=len(order))).tolist()
    assert part_of_each == sorted(zlib.crc32(w) % WORD_PARTS for w in distinct) == [zlib.crc32(distinct[k]) % WORD_PARTS for k in order]
    for same in (words, closed_words(distinct).take(pa.array(numbers))):
        assert all(np.array_equal(a, b) for a, b in zip(word_contexts(same, range(0, 5000, 50)), (keys, word), strict=True))


def test_counts_of_several_lists_add_up():
    none = np.zeros(0, np.int64)
    assert [x.tolist() for x in added_up([(none, none)])] == [[], []]
    counts = [(np.array([2, 5, 9]), np.array([1, 0, 4])), (none, none), (np.array([1, 5]), np.array([3, 7]))]
    assert [x.tolist() for x in added_up(counts)] == [[1, 2, 5, 9], [3, 1, 7, 4]]


def test_texts_stay_in_place_while_they_are_scored(spark):
    """Tokens are most of the data, so no step may send them to other tasks."""
    plan = score_texts(documents(spark, made_up_texts()))._jdf.queryExecution().executedPlan().toString()
    assert "FileScan" in plan and not re.search(r"\btokens#", plan)


def test_url_trees_do_not_go_by_hyphens(spark):
    hosts = {"my-garden.example.net": "allow", "old-town-library.org": "allow", "www.riverschool.com": "allow", "m.qwerty.example.org": "allow",
             "freecasinobonus77777.example.net": "block", "casinowin.example.com": "block", "cheap-pills.example.com": "block"}
    rows = spark.createDataFrame([(k, f"http://{host}/") for k, host in enumerate(hosts)], "page_id long, url string")
    judged = judge_urls(rows, train_url_model(labelled_urls(spark)), [])
    assert {r.host: r.verdict for r in judged.collect()} == hosts
