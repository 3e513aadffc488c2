"""Byte-level BPE ids of whole texts, for counting and packing.

The vocabulary is read once by the Spark driver and broadcast; it has a fixed size.  Texts
are split where the tokenizer never merges, and the ids of a word are remembered in a table
of bounded size.
"""

from __future__ import annotations

import hashlib
import json
import os
import re

import numpy as np
import tiktoken

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MEMO_WORDS = 150_000

# White space as the tokenizer counts it; \s would add the controls U+001C to U+001F.
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_CHUNK = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
_encoders: dict[str, TextEncoder] = {}


def read_vocabulary(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def default_vocabulary(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte: itself if printable, else the next from U+0100."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [byte for byte in range(256) if byte not in shown]
    return {chr(byte): byte for byte in shown} | {chr(256 + place): byte for place, byte in enumerate(hidden)}


class TextEncoder(dict):
    """Maps a word with its leading space to the little-endian 32-bit ids of its tokens."""

    def __init__(self, vocabulary: bytes):
        super().__init__()
        stored = json.loads(vocabulary)
        alphabet = _byte_alphabet()
        self.special = {token["content"]: token["id"] for token in stored["added_tokens"]}
        ranks = {bytes(alphabet[c] for c in word): rank for word, rank in stored["model"]["vocab"].items() if word not in self.special}
        self.encoding = tiktoken.Encoding("stored", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.specials = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None

    def __missing__(self, word: str) -> bytes:
        if len(self) >= MEMO_WORDS:
            self.clear()
        ids = np.array(self.encoding.encode_ordinary(word), dtype="<u4").tobytes()
        if len(word) <= 64:
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of a text, special tokens in it included, as little-endian 32-bit numbers."""
        if self.specials is None or not any(token in text for token in self.special):
            return b"".join(map(self.__getitem__, _CHUNK.findall(text)))
        parts = self.specials.split(text)
        return b"".join(np.array([self.special[p]], "<u4").tobytes() if p in self.special else b"".join(map(self.__getitem__, _CHUNK.findall(p))) for p in parts)


def encoder(vocabulary: bytes) -> TextEncoder:
    """The encoder of a vocabulary, built once per Python process."""
    key = hashlib.sha256(vocabulary).hexdigest()
    if key not in _encoders:
        _encoders[key] = TextEncoder(vocabulary)
    return _encoders[key]
