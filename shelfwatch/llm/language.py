"""Languages of a text as a mixture, estimated from character trigrams by expectation-maximisation.

Training counts the trigrams of each known language over all its documents in tables of
fixed size.  For a text, every word has a likelihood under each language.
Expectation-maximisation finds the shares of the languages that explain the words best.
Further languages are tried one by one, largest share first, and each is accepted only if it
raises the likelihood by more than a penalty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 15
ROUNDS = 20
UNKNOWN = "und"

_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], dtype=np.uint32)


@dataclass(frozen=True)
class Model:
    languages: list[str]
    scores: np.ndarray  # log-probability of each trigram bucket, by language


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(code).isalpha() for code in range(0x110000)), dtype=bool, count=0x110000)


def trigrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The trigram bucket around every letter of the lower-cased text, and where each word's letters begin."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    letter = _letters()[codes]
    codes = np.where(letter, codes, np.uint32(0))
    places = np.flatnonzero(letter)
    mixed = codes[places - 1] * _FACTORS[0] + codes[places] * _FACTORS[1] + codes[places + 1] * _FACTORS[2]
    mixed = (mixed ^ (mixed >> np.uint32(15))) * _FACTORS[1]
    return (mixed >> np.uint32(17)).astype(np.int64), np.flatnonzero(np.diff(places, prepend=-2) > 1)


def train(docs: DataFrame) -> Model:
    """Count trigrams over all rows of (text, lang) whose lang is not null."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch.column(0), batch.column(1).to_pylist()):
                table = counts.setdefault(lang, np.zeros(BUCKETS, dtype=np.int64))
                table += np.bincount(trigrams(text.as_py() or "")[0], minlength=BUCKETS)
        tables = [table.tobytes() for table in counts.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(tables, pa.binary())], ["lang", "counts"])

    def add(key: tuple, tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for batch in tables:
            for table in batch.column(1):
                total += np.frombuffer(table.as_py(), dtype=np.int64)
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.string()), pa.array([total.tobytes()], pa.binary())], ["lang", "counts"])

    schema = "lang string, counts binary"
    known = docs.where("lang IS NOT NULL").select("text", "lang").mapInArrow(count, schema)
    rows = sorted(known.groupBy("lang").applyInArrow(add, schema).collect(), key=lambda row: row["lang"])
    if not rows:
        return Model([], np.zeros((BUCKETS, 0), dtype=np.float32))
    counts = np.stack([np.frombuffer(row["counts"], dtype=np.int64) for row in rows], axis=1) + 0.5
    return Model([row["lang"] for row in rows], np.log(counts / counts.sum(axis=0)).astype(np.float32))


def mixture(text: str, model: Model) -> np.ndarray | None:
    """The share of each language in the words of a text; None without letters or languages."""
    buckets, first = trigrams(text)
    if not buckets.size or not model.languages:
        return None
    words = np.add.reduceat(model.scores[buckets], first, axis=0).astype(np.float64)
    best = words.max(axis=1, keepdims=True)
    likelihood = np.exp(words - best)
    shares = np.full(len(model.languages), 1 / len(model.languages))
    for _ in range(ROUNDS):
        updated = shares * (likelihood.T @ (1 / (likelihood @ shares))) / len(words)
        moved, shares = np.abs(updated - shares).max(), updated
        if moved < 1e-3:
            break
    penalty = np.log(len(words) + 1)
    alone = (words - best).sum(axis=0)
    order = [k for k in np.argsort(-shares) if shares[k] > 0]
    chosen, reached = order[:1], alone[order[0]]
    for k in order[1:]:
        trial = [*chosen, k]
        value = np.logaddexp.reduce((words - best)[:, trial] + np.log(shares[trial] / shares[trial].sum()), axis=1).sum()
        if value - reached > penalty:
            chosen, reached = trial, value
    if len(chosen) == 1:
        chosen = [alone.argmax()]
    found = np.zeros_like(shares)
    found[chosen] = shares[chosen] if len(chosen) > 1 else 1.0
    return found / found.sum()


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """Per document: doc_id, lang_pred (its main language), score (that language's share) and all languages found.

    Null texts and texts without letters are ``und`` with score 0 and no languages, as is
    every text if no language was learned.  Repeated rows are judged one by one; only
    ``doc_id`` and ``text`` are read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores, found = [], [], []
            for text in batch.column(1):
                shares = mixture(text.as_py() or "", model)
                main = int(shares.argmax()) if shares is not None else -1
                names.append(UNKNOWN if shares is None else model.languages[main])
                scores.append(0.0 if shares is None else float(shares[main]))
                found.append([] if shares is None else [model.languages[k] for k in np.argsort(-shares) if shares[k] > 0])
            columns = [batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(found, pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score", "languages"])

    schema = "doc_id bigint, lang_pred string, score double, languages array<string>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)
