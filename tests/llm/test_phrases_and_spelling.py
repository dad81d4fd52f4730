"""Collocations and spelling variants against brute force."""

import random
import re
from collections import Counter, defaultdict

from churnkit.llm.collocations import find_collocations
from churnkit.llm.spelling import spelling_variants
from tests.llm.texts import made_up_texts

LOWER = {i: i + 32 for i in range(65, 91)}


def phrase_rows(seed: int) -> list[tuple[str | None, str | None]]:
    """Texts of few words, so that phrases repeat; odd texts and languages among them."""
    draw = random.Random(seed)
    words = ["a", "b", "C", "é", "d'e", "f\x01", " g", "h-i"]
    rows = [(draw.choice(["en", "de", None, ""]), "".join(draw.choice(words) + draw.choice([" ", " ", " ", "\t", ", ", ".\n", "  ", "\r"]) for _ in range(60))) for _ in range(40)]
    return rows + [("en", None), ("en", ""), ("xx", " \t,. "), rows[0], rows[0]] + [("en", t) for _, t in made_up_texts()]


def best_phrases(rows, least, top):
    """lang -> the first phrases as (phrase, a, l, r, n, score), counted one by one."""
    counts = defaultdict(Counter)
    for lang, text in rows:
        seen = counts["und" if lang is None else lang]
        for piece in re.split("[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = [w for w in re.split("[ \t]+", piece) if w]
            seen[""] += len(words)
            seen.update(" ".join(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    found = {}
    for lang, n in counts.items():
        often = {p: a for p, a in n.items() if " " in p and a >= least}
        inner = {q for p, a in often.items() if p.count(" ") == 2 for q in (p.rsplit(" ", 1)[0], p.split(" ", 1)[1]) if 2 * a >= n[q]}
        scored = []
        for phrase in often.keys() - inner:
            words, a = phrase.split(" "), often[phrase]
            cuts = [(n[" ".join(words[:k])], n[" ".join(words[k:])]) for k in range(1, len(words))]
            score, _, (l, r) = min((10**6 * a * a // (l * r), k, (l, r)) for k, (l, r) in enumerate(cuts))
            scored.append((-score, -a, phrase.encode(), (phrase, a, l, r, n[""], score)))
        found[lang] = [s[-1] for s in sorted(scored)[:top]]
    return {lang: phrases for lang, phrases in found.items() if phrases}


def test_collocations_are_those_of_brute_force(spark):
    for seed, least, top in ((1, 3, 2000), (2, 10, 7)):
        rows = phrase_rows(seed)
        docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, rank int, phrase string").repartition(3)
        found = defaultdict(list)
        for r in find_collocations(docs, least, top=top).orderBy("lang", "rank").collect():
            found[r.lang].append(tuple(r)[2:])
            assert r["rank"] == len(found[r.lang])
        assert found == best_phrases(rows, least, top)


def test_no_texts_give_no_collocations(spark):
    none = spark.createDataFrame([], "lang string, text string")
    assert find_collocations(none).count() == 0
    assert find_collocations(spark.createDataFrame([(None, None)], none.schema)).count() == 0


def apart_by_one(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_spelling_variants_are_those_of_brute_force(spark):
    draw = random.Random(5)
    words = {"".join(draw.choices("aabé", k=draw.randint(2, 5))) for _ in range(120)}
    words |= {"seldom", "seldoms", "eldom", "zzz", "zzzz", "zzzzz", "B"}
    counts = {w: draw.choice([1, 2, 2, 9, 9, 40, 41, 400]) for w in words}
    text = " ".join(f"{w}," * n for w, n in counts.items())
    rows = [(1, text.upper().replace("É", "é")), (2, None), (3, ""), (4, "12 - ß× ÷ ÿ 漢字")]
    counts |= {"ß×": 1, "÷": 1, "ÿ": 1, "b": counts.pop("B")}
    counts = {w: n for w, n in counts.items() if len(w) >= 2 and n >= 2}
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, word string")
    found = {r.word: tuple(r)[1:] for r in spelling_variants(docs, 2, 2, 4).collect()}
    forms = {}
    for w, n in counts.items():
        near = sorted((-counts[v], v) for v in counts if apart_by_one(w, v))
        forms[w] = (near[0][1] if near and -near[0][0] >= 4 * n else None, len(near))
    expected = {}
    for w, n in counts.items():
        root, (form, n_near) = w, forms[w]
        while forms[root][0]:
            root = forms[root][0]
        expected[w] = (form, root, n, n_near, form and counts[form])
    assert found == expected
    assert spelling_variants(docs.where("doc_id = 2")).count() == 0
