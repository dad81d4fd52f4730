"""HTML extraction and archive conversion, on pages made up for the tests."""

import base64
import gzip
import hashlib
import os
import random
import re

import pytest

from churnkit.llm.html_text import (
    FEATURES,
    LABELLED_PAGES,
    block_features,
    extract_main_text,
    is_main,
    main_text,
    shaped_page,
    text_blocks,
    train_block_tree,
)
from churnkit.llm.warc import ARC_FIELDS, arc_records, archive_round_trip

ARTICLE = "A storm crossed the whole island in the night, and the ferry stayed in the harbour until the wind had gone."


@pytest.fixture(scope="module")
def tree(spark):
    return train_block_tree(spark)


def test_tree_finds_the_marked_blocks_of_its_pages(tree):
    for page in LABELLED_PAGES:
        assert main_text(page, tree) == "\n\n".join(b.text for b in text_blocks(page) if b.label)


def test_article_without_its_surroundings(spark, tree):
    page = f"""<html><head><title>t</title><script>var x = "<p>no</p>";</script></head><body class="has-sidebar">
        <header><h1>The Paper</h1></header><nav><a href=a>Home</a></nav><div class="cookie-notice">{ARTICLE}</div>
        <article><h1>Storm &amp; sea</h1><p>{ARTICLE}<p>Yes.<br>No.<div class=ad>{ARTICLE}</div><form>Name</form></article>
        <aside>{ARTICLE}</aside><section id="comments"><p>{ARTICLE}</section><footer>&copy; us</footer>"""
    rows = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", "")], "page_id long, url string, html string")
    texts = {r.page_id: r.text for r in extract_main_text(rows, tree).collect()}
    assert texts == {1: f"Storm & sea\n\n{ARTICLE}\n\nYes. No.", 2: "", 3: ""}


def test_article_of_a_page_without_named_regions(tree):
    page = f"""<div><a href=a>Home</a> <a href=b>News</a></div><div>Log in</div><h1>Storm at sea</h1><p>{ARTICLE}</p>
        <p>{ARTICLE} {ARTICLE}</p><div>Buy shoes now and save half of the price</div><div>Copyright 2020 by the paper</div>"""
    assert main_text(page, tree) == f"Storm at sea\n\n{ARTICLE}\n\n{ARTICLE} {ARTICLE}"


def used_features(tree):
    return {FEATURES[tree[0]]} | used_features(tree[2]) | used_features(tree[3]) if isinstance(tree, tuple) else set()


def shares(pages, tree):
    """Of the marked text and of all found text, the share of characters that is both."""
    marked = found = both = 0
    for page in pages:
        blocks = text_blocks(page)
        for block, features in zip(blocks, block_features(blocks), strict=True):
            size, is_found = len(block.text), is_main(features, tree)
            marked, found, both = marked + size * block.label, found + size * is_found, both + size * (block.label and is_found)
    return both / marked, both / found


def test_tree_judges_unseen_pages_by_words_and_neighbours(tree):
    assert {"words", "link_density", "words_before", "words_after", "link_density_before", "link_density_after"} <= used_features(tree)
    draw = random.Random(99)
    assert min(shares([shaped_page(draw) for _ in range(300)], tree)) > 0.97


def test_sample_pages_with_and_without_their_regions(spark, tree, data_root):
    rows = spark.read.parquet(os.path.join(data_root, "sf0.01", "pages.parquet")).where("html is not null").select("html").collect()
    pages = [r.html.replace("<article>", "<article data-main>") for r in rows]
    assert shares(pages, tree) == (1, 1)
    plain = [re.sub("<(/?)(article|nav|footer)", r"<\1div", p).replace(' class="ad"', "") for p in pages]
    assert min(shares(plain, tree)) > 0.95


def test_pages_with_more_columns_repeated_rows_and_none(spark, tree):
    rows = spark.createDataFrame([(1, "u", "<p>" + ARTICLE, "x", 5)] * 2, "page_id long, url string, html string, text string, words int")
    assert [tuple(r) for r in extract_main_text(rows, tree).collect()] == [(1, "u", ARTICLE)] * 2
    assert extract_main_text(rows.where("false"), tree).collect() == []


def archive(name, version, records):
    head = f"{version} 0 Test\n{' '.join(ARC_FIELDS[version])}\n".encode()
    content = f"filedesc://{name} 0.0.0.0 20200101 text/plain {len(head)}\n".encode() + head + b"\n"
    more = "" if version == 1 else "200 - - 0 x.arc "
    for url, body in records:
        content += f"{url} 1.2.3.4 20200102030405 text/html {more}{len(body)}\n".encode() + body + b"\n"
    return name, content


def http(number, payload):
    return f"HTTP/1.0 200 OK\r\nX-Record-Number: {number}\r\n\r\n".encode() + payload


def test_archives_of_both_versions_survive_the_round_trip(spark, scratch):
    payloads = {5: b"same", 2: b"same", 3: b"", 4: b"\r\n\r\nline\nhttp://x 1 2 3 4\n", 9: b"", 7: bytes(range(256)) * 500}
    bodies = [(f"http://h/{n} with blank", http(n, p)) for n, p in payloads.items()]
    files = [archive("a.arc", 1, bodies[:3]), archive("b.arc", 2, bodies[3:]), ("none.arc", None)]
    rows = archive_round_trip(spark.createDataFrame(files, "archive string, content binary"), scratch).collect()
    first = {5: 2, 9: 3}
    assert len(rows) == len(payloads)
    for row in rows:
        payload = payloads[row.number]
        assert row.uri == f"http://h/{row.number} with blank"
        assert (row.payload_bytes, row.payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert (row.warc_type, row.refers_to_number) == (("revisit", first[row.number]) if row.number in first else ("response", None))


def test_compressed_archives_and_a_very_frequent_payload(spark, scratch):
    bodies = [(f"http://h/{n}", http(n, b"same" if n % 2 else b"own %d" % n)) for n in range(3000)]
    (name, plain), (_, rest) = archive("a.arc.gz", 1, bodies[:1500]), archive("b.arc.gz", 1, bodies[1500:])
    cut = plain.index(b"http://h/700 ")
    files = [(name, gzip.compress(plain[:cut]) + gzip.compress(plain[cut:])), ("b.arc.gz", gzip.compress(rest))]
    rows = archive_round_trip(spark.createDataFrame(files, "archive string, content binary"), scratch).collect()
    assert {r.number: r.refers_to_number for r in rows} == {n: 1 if n % 2 and n > 1 else None for n in range(3000)}


def test_damaged_archives_are_refused():
    _, content = archive("a.arc", 1, [("http://h/", b"body")])
    with pytest.raises(ValueError, match="cut off"):
        list(arc_records(content[:-3]))
    with pytest.raises(ValueError, match="no record header"):
        list(arc_records(content + b"nonsense\n"))
