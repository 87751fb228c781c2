"""Splitting whole texts into words inside Python tasks, at byte level.

``bytes.translate`` lower-cases ``A-Z`` and turns every separator into a space in one
pass; bytes from 0x80 up belong to multi-byte characters, which are word characters.
"""

from __future__ import annotations


def _table(separators: set[int]) -> bytes:
    return bytes(32 if b in separators else b + 32 if 65 <= b <= 90 else b for b in range(256))


_LETTERS_AND_DIGITS = {*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)}
#: Words are runs of ASCII letters and digits and of all non-ASCII characters.
PLAIN_WORDS = _table(set(range(256)) - _LETTERS_AND_DIGITS)
#: Words are whatever stands between ASCII white space.
SPACED_WORDS = _table({32, *range(9, 14)})


def split_words(text: bytes, table: bytes = PLAIN_WORDS) -> list[bytes]:
    """The words of a UTF-8 text in order, ``A-Z`` lower-cased."""
    return text.translate(table).split()
