"""Encoding whole texts with a ``tokenizers`` file, each distinct word once.

The public byte-pair tokenizers cut a text into words first and merge only inside
words, and a corpus repeats its words. Encoding a word once and looking it up
afterwards gives the same ids as encoding the whole text, several times faster.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Callable, Sequence
from functools import lru_cache

from tokenizers import Tokenizer

CACHED_PIECES = 700_000
_CODES = {2: "H", 4: "I"}  # unsigned numbers of so many bytes
LONGEST_CACHED = 64  # characters; longer pieces hardly ever come again

# How the tokenizers cut Latin-1 text, with and without ids for white space.
_LETTERS = "A-Za-zªµºÀ-ÖØ-öø-ÿ"
_NUMBERS = "0-9²³¹¼-¾"
_SPACES = r"\t-\r \x85\xa0"
_SPACED = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{_LETTERS}]+| ?[{_NUMBERS}]+"
                     rf"| ?[^{_SPACES}{_LETTERS}{_NUMBERS}]+|[{_SPACES}]+(?![^{_SPACES}])|[{_SPACES}]+")
_BARE = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTERS}]+|[{_NUMBERS}]|[^{_SPACES}{_LETTERS}{_NUMBERS}]+")
# A single space between two words always begins a new piece.
_WORD_STARTS = re.compile(r"(?<=\S)(?= \S)")
# Byte-level vocabularies write a byte as its Latin-1 character; those that do not show are numbered from 256.
_HIDDEN_BYTES = [b for b in range(256) if b == ord(" ") or not chr(b).isprintable()]
_AS_WRITTEN = {b: 256 + n for n, b in enumerate(_HIDDEN_BYTES)}


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class _Lookup(dict):
    """Computes a missing value and keeps it while there is room; frequent words come early."""

    def __init__(self, compute: Callable[[str], bytes], limit: int):
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, key: str) -> bytes:
        value = self.compute(key)
        if len(self) < self.limit and len(key) <= LONGEST_CACHED:
            self[key] = value
        return value


class WordEncoder:
    """Ids of texts as little-endian bytes, ``width`` bytes for each id.

    Texts that hold the name of a special token are encoded whole, so that it gets its own id.
    """

    def __init__(self, path: str, width: int = 4, cached_pieces: int = CACHED_PIECES):
        self.tokenizer = Tokenizer.from_file(path)
        names = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.added = re.compile("|".join(map(re.escape, names)), re.IGNORECASE) if names else None
        if self.tokenizer.get_vocab_size() > 1 << 8 * width:
            raise ValueError(f"{width} bytes do not hold the ids of {path}")
        self.width = width
        self.spaced = self.encode_plainly("a  a") != self.encode_plainly("a a")
        self.merges = self.tokenizer.model
        self.pieces = _Lookup(self._encode_piece, cached_pieces)

    def pack(self, ids: Sequence[int]) -> bytes:
        return struct.pack(f"<{len(ids)}{_CODES[self.width]}", *ids)

    def encode_plainly(self, text: str) -> bytes:
        """Ids of a text in one go, without the cache."""
        return self.pack(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _encode_piece(self, piece: str) -> bytes:
        if max(piece) > "\xff":
            return self.encode_plainly(piece)
        written = piece.encode().decode("latin-1").translate(_AS_WRITTEN)
        return self.pack([token.id for token in self.merges.tokenize(written)])

    def _cut(self, text: str) -> list[str]:
        """Pieces of a text that are encoded independently; words with letters beyond Latin-1 stay whole."""
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            words = _WORD_STARTS.split(text)
            return [text] if len(words) == 1 else [piece for word in words for piece in self._cut(word)]
        return _SPACED.findall(text) if self.spaced else _BARE.findall(text.lower())

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text; null counts as empty."""
        if text and self.added and self.added.search(text):
            return self.encode_plainly(text)
        return b"".join(map(self.pieces.__getitem__, self._cut(text))) if text else b""


@lru_cache(maxsize=1)
def word_encoder(path: str, width: int = 4, cached_pieces: int = CACHED_PIECES) -> WordEncoder:
    """The encoder of this process; tasks that follow each other share its caches."""
    return WordEncoder(path, width, cached_pieces=cached_pieces)
