"""Words of texts as byte strings: one table look-up per byte, then a split at blanks."""

from __future__ import annotations

_KEPT = b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256))

#: A-Z in lower case, all else as it is.
LOWER = bytes(range(256)).lower()
#: A-Z in lower case; what is neither a letter, a digit nor part of a non-ASCII character: blank.
LETTERS = bytes(b if b in _KEPT else 32 for b in LOWER)


def letter_words(text: bytes | None) -> list[bytes]:
    """Lower-cased words of letters, digits and non-ASCII characters; none for null."""
    return text.translate(LETTERS).split() if text else []


def blank_words(text: bytes | None) -> list[bytes]:
    """Words between ASCII white space, A-Z in lower case; none for null."""
    return text.translate(LOWER).split() if text else []
