"""SentencePiece BPE models as the tasks use them: vocabulary, normalisation with source
alignment, and the cut points that no piece crosses."""

from __future__ import annotations

import os
import re
import struct
from functools import lru_cache

import numpy as np
import sentencepiece

#: The character that stands for a space inside pieces.
SPACE = "▁"
SPACE_BYTES = SPACE.encode()


def _fields(message: bytes):
    """``(number, value)`` of each field of a protocol-buffer message."""
    at = 0

    def varint():
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        key = varint()
        kind = key & 7
        if kind == 0:
            value = varint()
        else:
            size = varint() if kind == 2 else 8 if kind == 1 else 4
            value = message[at : at + size]
            at += size
        yield key >> 3, value


class CharacterMap:
    """The compiled character map of a model: a double-array trie from source strings to
    replacements, read where the model keeps it."""

    def __init__(self, compiled: bytes):
        size = struct.unpack_from("<I", compiled)[0]
        self._units = np.frombuffer(compiled, "<u4", size // 4, 4).tolist()
        self._targets = compiled[4 + size :]
        # First bytes with a rule; text without them is copied as it is.
        starts = bytes(b for b in range(256) if self._step(0, b)[1] is not None)
        self.starts = re.compile(b"[" + re.escape(starts) + b"]") if starts else None

    def _step(self, node: int, byte: int) -> tuple[int, int | None]:
        """The unit reached from ``node`` by ``byte``; ``None`` where the trie ends."""
        if node == 0:
            node = self._offset(self._units[0])
        node ^= byte
        if node >= len(self._units) or self._units[node] & 0x800000FF != byte:
            return 0, None
        return node ^ self._offset(self._units[node]), node

    @staticmethod
    def _offset(unit: int) -> int:
        return (unit >> 10) << ((unit & 512) >> 6)

    def longest(self, text: bytes, at: int) -> tuple[int, bytes | None]:
        """Length of the longest source string of a rule at ``at`` and its replacement."""
        node, best = 0, (0, None)
        for end in range(at, len(text)):
            node, unit = self._step(node, text[end])
            if unit is None:
                break
            if self._units[unit] >> 8 & 1:
                target = self._units[node] & 0x7FFFFFFF
                best = (end + 1 - at, self._targets[target : self._targets.index(b"\0", target)])
        return best


class PieceModel:
    """A BPE model with byte fallback, loaded once per Python worker."""

    def __init__(self, path: str):
        self.library = sentencepiece.SentencePieceProcessor(model_file=path)
        library, size = self.library, self.library.get_piece_size()
        parts = dict(f for f in _fields(library.serialized_model_proto()) if f[0] in (2, 3))
        training, normal = dict(_fields(parts[2])), dict(_fields(parts[3]))
        if training.get(3, 1) != 2 or not training.get(35, 0) or training.get(24, 0):
            raise ValueError(f"{path} is not a BPE model with byte fallback and leading spaces")
        compiled = normal.get(2, b"")
        self.characters = CharacterMap(compiled) if compiled else None
        self.adds_space = bool(normal.get(3, 1))
        self.drops_spaces = bool(normal.get(4, 1))
        self.pieces = {
            library.id_to_piece(i): i
            for i in range(size)
            if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i) or library.is_unused(i))
        }
        #: The ids as decimal texts.
        self.numbers = [str(i) for i in range(size)]
        #: UTF-8 length of what each id stands for in the normalised text.
        self.sizes = np.ones(size, dtype=np.int64)
        for piece, i in self.pieces.items():
            self.sizes[i] = len(piece.encode())
        #: The same with plain spaces.
        self.plain_sizes = self.sizes.astype(np.int32)
        for piece, i in self.pieces.items():
            self.plain_sizes[i] = len(piece.replace(SPACE, " ").encode())
        # Encoding word by word is exact where spaces only ever lead a piece and the
        # normaliser leaves the text's spaces alone.
        self.by_word = (
            not self.characters
            and self.adds_space
            and not self.drops_spaces
            and not any(SPACE in piece.lstrip(SPACE) for piece in self.pieces)
        )

    def normalise(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """The normalised text and, for each of its bytes and its end, the byte offset of
        the source it came from.

        At each place the longest source string of the character map is replaced; all
        bytes of a replacement point to the start of what they replace.
        """
        source = np.frombuffer(text, np.uint8)
        at = np.arange(len(text) + 1, dtype=np.int32)
        if self.characters and self.characters.starts:
            out, origin, done = [], [], 0
            match = self.characters.starts.search(text)
            while match:
                start = match.start()
                length, target = self.characters.longest(text, start)
                if length:
                    out += [text[done:start], target]
                    origin += [at[done:start], np.full(len(target), start, np.int32)]
                    done = start + length
                    match = self.characters.starts.search(text, done)
                else:
                    step = start + 1
                    while step < len(text) and text[step] & 0xC0 == 0x80:
                        step += 1
                    match = self.characters.starts.search(text, step)
            text = b"".join([*out, text[done:]])
            at = np.concatenate([*origin, at[done:]])
            source = np.frombuffer(text, np.uint8)
        if self.drops_spaces:
            space = source == 32
            follows = np.concatenate([[True], space[:-1]])
            keep = ~(space & follows)
            kept = np.flatnonzero(keep)
            if len(kept) and space[kept[-1]]:
                kept = kept[:-1]
            end = at[kept[-1] + 1] if len(kept) else at[-1]
            source, at = source[kept], np.concatenate([at[kept], [end]])
        if self.adds_space and len(source):
            source = np.concatenate([np.array([32], np.uint8), source])
            at = np.concatenate([at[:1], at])
        widths = np.where(source == 32, len(SPACE_BYTES), 1)
        return source.tobytes().replace(b" ", SPACE_BYTES), np.repeat(at, np.concatenate([widths, [1]]))


@lru_cache(maxsize=4)
def load_piece_model(path: str) -> PieceModel:
    return PieceModel(path)


#: One stretch of spaces and the word after it.
WORD = re.compile(" *[^ ]+| +")


class WordCache(dict):
    """What ``compute`` gives for a word, kept for short words up to a fixed number of
    them; when full it starts anew."""

    def __init__(self, compute, entries: int = 300_000, longest: int = 40):
        super().__init__()
        self._compute, self._entries, self._longest = compute, entries, longest

    def __missing__(self, word: str):
        value = self._compute(word)
        if len(word) <= self._longest:
            if len(self) >= self._entries:
                self.clear()
            self[word] = value
        return value


def model_path(folder: str | None, name: str) -> str:
    """A vocabulary file in ``folder``, by default the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
