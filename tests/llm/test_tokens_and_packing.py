"""Token files and packing against the tokenizer itself and against each other."""

import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from churnkit.llm.packing import length_patterns, nonnegative_least_squares, pack_documents, plan_packs
from churnkit.llm.sequence_files import read_documents, write_sequences
from churnkit.llm.tokens import TextEncoder
from tests.llm.texts import documents, made_up_texts

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def expected_ids(texts):
    encoded = Tokenizer.from_file(VOCABULARY).encode_batch([t or "" for t in texts], add_special_tokens=False)
    return [[*e.ids, 1] for e in encoded]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_word_by_word_ids_equal_those_of_whole_texts():
    with open(VOCABULARY) as file:
        encoder = TextEncoder(file.read())
    texts = [t for _, t in made_up_texts()]
    texts += ["<|endoftext|> a<|startoftext|>b 's", "İstanbul ΣΑΣ ǅ ４ ½ ﬁ\x1cz\x85w\xa0q​", "日本語 。 \U0001f600! xͅ"]
    for text, ids in zip(texts, expected_ids(texts), strict=True):
        assert encoder.encode(None if text is None else text.encode()).tolist() == ids


def test_sequence_files_give_every_document_back(spark, scratch):
    rows = made_up_texts()
    read_back = read_documents(write_sequences(documents(spark, rows), scratch, length=64), scratch)
    start = 0
    for (doc_id, _), ids, row in zip(rows, expected_ids([t for _, t in rows]), read_back.orderBy("doc_id").collect(), strict=True):
        assert tuple(row) == (doc_id, start, len(ids), crc(ids))
        start += len(ids)


def test_packing_places_every_piece_without_gaps(spark):
    rows = made_up_texts()
    ids = {d: i for (d, _), i in zip(rows, expected_ids([t for _, t in rows]), strict=True)}
    packed = pack_documents(documents(spark, rows), capacity=512).collect()
    by_sequence = {}
    for row in packed:
        own = ids[row.doc_id][row.start:row.start + row.length]
        assert (row.start, row.length, row.ids_crc32) == (512 * row.piece, len(own), crc(own))
        by_sequence.setdefault(row.sequence_id, []).append((row.offset, row.length))
    assert sum(r.length for r in packed) == sum(map(len, ids.values()))
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 512


def test_empty_tables_have_no_sequences(spark, scratch):
    none = documents(spark, [])
    assert pack_documents(none).count() == 0
    assert read_documents(write_sequences(none, scratch), scratch).count() == 0


def test_plans_come_close_to_the_fewest_possible_sequences():
    counts = np.bincount(np.minimum(np.random.default_rng(5).lognormal(6, 1, 20_000).astype(int) + 1, 4096), minlength=4097)
    packs = plan_packs(counts, 4096)
    placed = np.zeros(4097, int)
    for lengths, n in packs:
        assert sum(lengths) <= 4096
        np.add.at(placed, list(lengths), n)
    assert (placed == counts).all()
    assert sum(n for _, n in packs) <= 1.005 * (counts @ np.arange(4097)) / 4096 + 1


def test_least_squares_stays_nonnegative():
    a = np.array([[1.0, 0.0, 1.0], [0.0, 1.0, 1.0]])
    assert np.allclose(a @ nonnegative_least_squares(a, np.array([2.0, 3.0])), [2, 3])
    assert nonnegative_least_squares(a, np.array([-1.0, 3.0])).min() >= 0
    assert length_patterns(4, 2) == [(4,), (3, 1), (2, 2)]
