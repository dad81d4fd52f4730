"""Token ids of whole texts for vocabularies that drop white space.

Such a vocabulary encodes every word alone, so a text's ids are its words' ids in a row. Each
task encodes a distinct word once and looks the rest up, several times faster than encoding
running text.
"""

from __future__ import annotations

import os
from array import array
from string import punctuation
from unicodedata import is_normalized

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

#: Words remembered by one Python worker (about 100 MB); beyond that it starts afresh.
REMEMBERED_WORDS = 400_000


def share_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Send a tokenizer file (1-2 MB) to the executors, which then need no such file.

    ``path`` defaults to ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


class LetterTable(dict):
    """For ``str.translate``: how the vocabulary spells a letter, asked once per letter."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer

    def __missing__(self, letter: int) -> str:
        plain = self.tokenizer.normalizer.normalize_str(chr(letter))
        self[letter] = "".join(p for p, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(plain))
        return self[letter]


class TextEncoder:
    """Encodes UTF-8 texts into little-endian unsigned 16-bit ids, closed by ``end_id``."""

    def __init__(self, tokenizer_json: str, end_id: int = 1):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        together, apart = self._ids("one  two\n"), self._ids("one") + self._ids("two")
        if together != apart or self.tokenizer.get_vocab_size() > 1 << 16:
            raise ValueError("needs a vocabulary of at most 65,536 ids that drops white space")
        self.end = array("H", [end_id]).tobytes()
        self.letters = LetterTable(self.tokenizer)
        self.known: dict[bytes, bytes] = {}
        self.pieces: dict[str, bytes] = {"": b""}

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _piece(self, piece: str) -> bytes:
        ids = self.pieces.get(piece)
        if ids is None:
            tokens = self.tokenizer.model.tokenize(piece)
            ids = self.pieces[piece] = array("H", [t.id for t in tokens]).tobytes()
        return ids

    def _word(self, word: bytes) -> bytes:
        text = word.decode()
        letters = text.rstrip(punctuation)
        if letters.lower().isalpha() and is_normalized("NFC", letters):  # the common case
            return self._piece(letters.translate(self.letters)) + self._piece(text[len(letters):])
        if "<|" in text:  # may hold a special token
            return array("H", self._ids(text)).tobytes()
        plain = self.tokenizer.normalizer.normalize_str(text)
        return b"".join(self._piece(p) for p, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(plain))

    def encode(self, text: bytes | None) -> np.ndarray:
        """Ids of a whole text with the end id; a null text has the end id alone."""
        words = text.split() if text else []
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
            self.pieces = {"": b""}
        known = self.known
        for word in set(words).difference(known):
            known[word] = self._word(word)
        return np.frombuffer(b"".join([*map(known.__getitem__, words), self.end]), "<u2")


_encoders: dict[tuple[int, int], TextEncoder] = {}


def encoder(shared: Broadcast, end_id: int) -> TextEncoder:
    """The Python worker's encoder, kept between tasks with the words it knows."""
    key = (hash(shared.value), end_id)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = TextEncoder(shared.value, end_id)
    return _encoders[key]
