"""Ids of a word-level BPE vocabulary with word ends, for whole texts.

The vocabulary marks the last symbol of a word.  Here a control character ends each word
instead, and joining it to the symbol before is the first merge of all; so a plain byte-pair
encoder gives the same ids in one call per text.  Texts with special tokens or with
characters outside the plain ranges below go through the tokenizers library itself.
"""

from __future__ import annotations

import hashlib
import json
import re

import tiktoken
from tokenizers import Tokenizer

from shelfwatch.llm.tokens import _byte_alphabet

END = "\x00"

# Latin letters, digits and general punctuation.  The tokenizer only lower-cases these.
_PLAIN = re.compile("[\x01-\x1b\x20-±´-¸º»¿-ɏ‐-‧‰-⁞€]*")
# What is split off the letters around it: a digit, a contraction, or a run of signs.
_LETTERS = "a-zªµºß-öø-ʯⱥⱦ"
_APART = re.compile(rf"[^{_LETTERS}{END}](?:(?<=[0-9])|(?<=')(?:s|t|re|ve|m|ll|d)|[^{_LETTERS}0-9{END}]*)")

_encoders: dict[str, WordEncoder] = {}


class WordEncoder:
    """Encoder of a stored vocabulary."""

    def __init__(self, vocabulary: bytes):
        stored = json.loads(vocabulary)
        self.tokenizer = Tokenizer.from_str(vocabulary.decode())
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = re.compile("|".join(re.escape(token["content"]) for token in stored["added_tokens"]) or "(?!)")
        suffix, alphabet = stored["model"]["end_of_word_suffix"], _byte_alphabet()
        ranks = {}
        for word, number in stored["model"]["vocab"].items():
            if not self.special.fullmatch(word):
                shown = word.removesuffix(suffix)
                ranks[bytes(alphabet[c] for c in shown) + (END.encode() if shown != word else b"")] = number
        self.encoding = tiktoken.Encoding("words", pat_str=f"[^{END}]+{END}", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        """The ids of a text, without special tokens of its own."""
        if not _PLAIN.fullmatch(text) or self.special.search(text):
            return self.tokenizer.encode(text, add_special_tokens=False).ids
        words = END.join(text.lower().split()) + END
        return self.encoding.encode_ordinary(_APART.sub(rf"{END}\g<0>{END}", words))


def word_encoder(vocabulary: bytes) -> WordEncoder:
    """The encoder of a vocabulary, built once per Python process."""
    key = hashlib.sha256(vocabulary).hexdigest()
    if key not in _encoders:
        _encoders[key] = WordEncoder(vocabulary)
    return _encoders[key]
