"""BPE encoding as a streaming transducer with bounded lookahead, and incremental decoding.

What follows a token can change it only through a chain of earlier and earlier merges, each
starting in the piece that the one before needs.  The longest such chain in the merge list
bounds how far ahead the encoder must read before a token is final.  Text of any length is
therefore encoded from a buffer of constant size.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import re
import unicodedata
from array import array
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.tokens import _byte_alphabet, read_vocabulary

MEMO_WORDS = 250_000
DECODED_AT_ONCE = 1 << 16

# The tokenizer does not count these four controls as white space, str.split does.
_CONTROLS = re.compile(r"[\x1c-\x1f]")
_SPACES = re.compile(r"[^\S\x1c-\x1f]+")

_coders: dict[str, Coder] = {}


def sufficient_lookahead(merges: list[tuple[str, str]], sizes: dict[str, int]) -> int:
    """How many symbols after a token can still change it, from the merges in order of rank."""
    ends: dict[str, list[str]] = {}  # a piece and what it ends with, from the whole to its last symbol
    reach: dict[str, int] = {}  # how far ahead the merges that start with a piece look
    for left, right in merges:
        ahead = sizes[right] + max(reach.get(piece, 0) for piece in ends.get(right, [right]))
        reach[left] = max(reach.get(left, 0), ahead)
        ends.setdefault(left + right, [left + right, *ends.get(right, [right])])
    return max((max(reach.get(piece, 0) for piece in pieces) for pieces in ends.values()), default=0)


class Coder(dict):
    """Encoder and decoder of a stored vocabulary; as a dict, the ids of white-space separated strings."""

    def __init__(self, vocabulary: bytes):
        super().__init__()
        stored = json.loads(vocabulary)
        model = stored["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.suffix = model["end_of_word_suffix"] or ""
        merges = [tuple(merge) for merge in model["merges"]]
        self.ranks = {merge: rank for rank, merge in enumerate(merges)}
        sizes = {word: len(word.removesuffix(self.suffix)) or len(word) for word in self.ids}
        self.lookahead = sufficient_lookahead(merges, sizes)
        self.sizes = sizes
        self.special = {token["content"]: token["id"] for token in stored["added_tokens"]}
        self.specials = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.pattern = regex.compile(stored["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.alphabet = {byte: shown for shown, byte in _byte_alphabet().items()}
        self.words: dict[str, list[int]] = {}
        self.joined = stored["decoder"] is None
        self.pieces = {number: word.encode() for word, number in (self.ids | self.special).items()}

    def merge_word(self, symbols: list[str]) -> list[str]:
        """Apply the merges to a short list of symbols in place, lowest rank first and leftmost first."""
        ranks, none = self.ranks, len(self.ranks)
        found = [ranks.get(pair, none) for pair in zip(symbols, symbols[1:])]
        while found and (least := min(found)) < none:
            place = found.index(least)
            symbols[place : place + 2] = [symbols[place] + symbols[place + 1]]
            del found[place]
            if place:
                found[place - 1] = ranks.get((symbols[place - 1], symbols[place]), none)
            if place < len(found):
                found[place] = ranks.get((symbols[place], symbols[place + 1]), none)
        return symbols

    def merge_buffer(self, symbols: list[str]) -> list[str]:
        """The same for a long buffer: each pass applies one merge everywhere."""
        ranks, none = self.ranks, len(self.ranks)
        while len(symbols) > 1:
            found = [ranks.get(pair, none) for pair in zip(symbols, symbols[1:])]
            least = min(found)
            if least == none:
                break
            place, merged = 0, []
            while place < len(symbols):
                joined = place < len(found) and found[place] == least
                merged.append(symbols[place] + symbols[place + 1] if joined else symbols[place])
                place += 2 if joined else 1
            symbols = merged
        return symbols

    def stream(self, symbols: Iterator[str]) -> Iterator[str]:
        """Tokens of a stream of symbols, each given out once nothing that follows can change it."""
        room = max(256, 2 * self.lookahead)
        waiting: list[str] = []
        for symbol in symbols:
            waiting.append(symbol)
            if len(waiting) < room + self.lookahead:
                continue
            given = 0
            for token in self.merge_buffer(waiting):
                if given + self.sizes[token] > room:
                    break
                given += self.sizes[token]
                yield token
            waiting = waiting[given:]
        yield from self.merge_buffer(waiting)

    def _word(self, word: str) -> list[int]:
        found = self.words.get(word)
        if found is None:
            symbols = [self.alphabet[byte] for byte in word.encode()]
            symbols[-1] += self.suffix
            short = len(symbols) <= self.lookahead
            found = [self.ids[token] for token in (self.merge_word(symbols) if short else self.stream(iter(symbols)))]
            if len(self.words) >= MEMO_WORDS:
                self.words.clear()
            if len(word) <= 64:
                self.words[word] = found
        return found

    def __missing__(self, chunk: str) -> bytes:
        ids = array("I")
        for word in self.pattern.findall(chunk):
            ids.extend(self._word(word))
        if len(self) >= MEMO_WORDS:
            self.clear()
        packed = ids.tobytes()
        if len(chunk) <= 64:
            self[chunk] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian 32-bit numbers."""
        parts = self.specials.split(text) if any(token in text for token in self.special) else [text]
        found = []
        for part in parts:
            if part in self.special:
                found.append(array("I", [self.special[part]]).tobytes())
            else:
                plain = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                chunks = _SPACES.split(plain) if _CONTROLS.search(plain) else plain.split()
                found.extend(map(self.__getitem__, chunks))
        return b"".join(found)

    def decode(self, ids: bytes) -> Iterator[bytes]:
        """UTF-8 text of packed ids, a bounded number at a time."""
        text = codecs.getincrementaldecoder("utf-8")("replace")
        for start in range(0, len(ids), 4 * DECODED_AT_ONCE):
            numbers = array("I", ids[start : start + 4 * DECODED_AT_ONCE])
            glue = b" " if self.joined else b""
            data = glue.join(map(self.pieces.__getitem__, numbers))
            yield text.decode(glue + data if start else data).encode()
        yield text.decode(b"", final=True).encode()


def coder(vocabulary: bytes) -> Coder:
    """The coder of a vocabulary, built once per Python process."""
    key = hashlib.sha256(vocabulary).hexdigest()
    if key not in _coders:
        _coders[key] = Coder(vocabulary)
    return _coders[key]


def round_trip(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Encode every document and decode its ids: doc_id, n_tokens and SHA-256 digests of the ids and of the decoded text.

    Null counts as the empty text, which has no tokens.  Only ``doc_id`` and ``text`` are read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used = coder(shared.value)
        for batch in batches:
            counts, ids_digests, text_digests = [], [], []
            for text in batch.column(1):
                ids = used.encode(text.as_py() or "")
                decoded = hashlib.sha256()
                for part in used.decode(ids):
                    decoded.update(part)
                counts.append(len(ids) // 4)
                ids_digests.append(hashlib.sha256(ids).hexdigest())
                text_digests.append(decoded.hexdigest())
            columns = [batch.column(0), pa.array(counts, pa.int64()), pa.array(ids_digests, pa.string()), pa.array(text_digests, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    schema = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)
