"""Decontamination and the similarity join against brute force."""

import random
import re
from itertools import combinations

from churnkit.llm import similarity_join
from churnkit.llm.components import connected_components
from churnkit.llm.decontaminate import drop_contaminated, find_benchmark_text
from churnkit.llm.membership import likely_members
from churnkit.llm.similarity_join import drop_near_duplicates, join_similar
from tests.llm.texts import documents, made_up_texts


def words_of(text):
    return re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())


def test_benchmark_windows_are_found_as_by_brute_force(spark):
    rows = made_up_texts()
    long = words_of(rows[5][1])
    items = [(1, rows[3][1]), (2, "One"), (2, b" ".join(long[-12:]).decode()), (3, None), (4, "?!"), (None, "one")]
    rows.append((99, "before " + " ".join(w.decode().upper() for w in words_of(rows[3][1])[:10]) + "; after"))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows = [(i, w[k:k + 10]) for i, t in items if i for w in [words_of(t)] if w for k in range(max(1, len(w) - 9))]
    found = {r.doc_id: r for r in find_benchmark_text(documents(spark, rows), benchmark).collect()}
    for doc_id, text in rows:
        words, hit, ids = words_of(text), set(), set()
        for item, window in windows:
            for k in range(len(words) - len(window) + 1):
                if words[k:k + len(window)] == window:
                    hit.update(range(k, k + len(window)))
                    ids.add(item)
        row = found[doc_id]
        assert row.n_words == len(words)
        assert {k for s in row.spans for k in range(s.start, s.end)} == hit
        assert row.item_ids == sorted(ids)
    kept = drop_contaminated(documents(spark, rows), benchmark)
    assert kept.columns == ["doc_id", "text", "length"]
    assert {r.doc_id for r in kept.collect()} == {d for d, r in found.items() if not r.spans}


def test_without_benchmark_items_nothing_is_contaminated(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    assert drop_contaminated(documents(spark, [(1, "a b"), (2, None)]), none).count() == 2


def test_similar_documents_are_linked_as_by_brute_force(spark):
    rows = made_up_texts()
    base = words_of(rows[7][1]) or [b"a"]
    base = (base * 20)[:60] + [b"x%d" % k for k in range(150)]
    for k in range(12):  # near copies, some of them just below the limit
        changed = list(base)
        for at in range(k // 2):
            changed[30 * at + 62] = b"changed%d" % k
        rows.append((200 + k, b" ".join(changed).decode()))
    sets = {}
    for doc_id, text in rows:
        words = words_of(text)
        sets[doc_id] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    links, classes = dict.fromkeys(sets, 0), {d: d for d in sets}
    for a, b in combinations(sets, 2):
        if sets[a] and 10 * len(sets[a] & sets[b]) >= 8 * len(sets[a] | sets[b]):
            links[a] += 1
            links[b] += 1
            old, new = max(classes[a], classes[b]), min(classes[a], classes[b])
            classes = {d: new if c == old else c for d, c in classes.items()}
    docs = documents(spark, rows)
    assert {r.doc_id: (r.class_id, r.n_links) for r in join_similar(docs).collect()} == {d: (classes[d], links[d]) for d in sets}
    assert {r.doc_id for r in drop_near_duplicates(docs).collect()} == set(classes.values())


def test_short_texts_at_the_limit_are_linked(spark):
    rows = []
    for k in range(600):  # 8 of 10 shingles in common, or 32 of 40
        words = " ".join(f"w{k}x{j}" for j in range((12, 36)[k % 2]))
        ends = (("one", "two"), ("a b c d", "e f g h"))[k % 2]
        rows += [(2 * k + side, f"{words} {end}") for side, end in enumerate(ends)]
    assert {r.doc_id: r.class_id for r in join_similar(documents(spark, rows)).collect()} == {d: d - d % 2 for d, _ in rows}


def test_join_of_no_documents(spark):
    assert join_similar(documents(spark, [])).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    edges = [(k, k + 1) for k in range(10, 40)] + [(100, k) for k in range(101, 130)] + [(7, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(10, 41), 10), **dict.fromkeys(range(100, 130), 100)}


def template_family(texts: int, copies: int, seed: int = 4) -> list[tuple[int, str]]:
    """Texts that share two thirds of their words, and near copies of the first few."""
    draw = random.Random(seed)
    word = lambda: f"w{draw.randrange(10**9)}"
    template = [word() for _ in range(300)]
    rows = [template + [word() for _ in range(150)] for _ in range(texts)]
    for k in range(copies):
        copy = list(rows[k])
        for _ in range(1 + k % 8):
            copy[draw.randrange(300, 450)] = word()
        rows.append(copy)
    return [(k, " ".join(words)) for k, words in enumerate(rows)]


def test_texts_of_one_template_are_not_compared_all_with_all(spark, monkeypatch):
    groups = []
    exact = similarity_join.exact_links
    monkeypatch.setattr(similarity_join, "exact_links", lambda docs, near, s: (groups.append(near), exact(docs, near, s))[1])
    found = {r.doc_id: (r.class_id, r.n_links) for r in join_similar(documents(spark, template_family(1500, 40))).collect()}
    assert found == {k: (k % 1500 if k < 1540 else k, int(k < 40 or k >= 1500)) for k in range(1540)}
    assert groups[0].groupBy("component").count().where("count > 5").count() == 0


def test_a_family_of_near_copies_larger_than_a_bucket_is_one_class(spark):
    draw = random.Random(6)
    base = [f"w{k}" for k in range(400)]
    rows = [(k, " ".join(base[:j] + [f"x{k}"] + base[j + 1:])) for k in range(700) for j in [draw.randrange(400)]]
    found = join_similar(documents(spark, rows)).collect()
    assert {(r.class_id, r.n_links) for r in found} == {(0, 699)}


def test_only_likely_members_are_kept(spark):
    rows, members = spark.range(20_000), spark.range(0, 20_000, 97)
    kept = {r.id for r in likely_members(rows, "id", members).collect()}
    assert kept >= set(range(0, 20_000, 97)) and len(kept) < 230
    assert likely_members(rows, "id", members.where("id < 0")).count() == 0
