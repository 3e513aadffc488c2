"""Toxic passages: maximum-scoring segments over word log-odds, calibrated by extreme-value statistics.

Training compares how many toxic and clean documents use each term (a word or its first
letters) and keeps those whose log-odds under a Dirichlet prior are significantly above
zero.  Every other word costs a constant, so a segment scores above zero only where toxic
terms cluster.  One linear scan finds all maximal segments of a text.  The chance that a
clean text of the same length reaches such scores follows an extreme-value law; its
logarithm is mapped to a probability.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAIN_DOCUMENTS = 10_000
MAX_TERMS = 50_000
STEMS = (4, 5, 6)
MEMO_WORDS = 200_000
SURE = -30.0  # log of the expected number of clean passages below which more evidence changes nothing

_TERM = re.compile(r"\w+")
_SCORE_SCHEMA = (
    "doc_id bigint, score double, log_e double, n_words bigint, "
    "passages array<struct<start: bigint, end: bigint, score: double>>"
)


@dataclass(frozen=True)
class Model:
    """Term weights, the cost of any other word, the law of clean scores and the log_e where toxic and clean are equally likely."""

    weights: dict[str, float]
    cost: float
    rate: float
    scale: float
    cut: float = 0.0

    def probability(self, log_e: float) -> float:
        return 1.0 / (1.0 + math.exp(min(max(log_e, SURE) - self.cut, 50.0)))


def _terms(words: Column) -> Column:
    """The distinct words of a document and their first letters, stems marked by a trailing ``*``."""
    stems = [F.transform(F.filter(words, lambda w, k=k: F.length(w) > k), lambda w, k=k: F.concat(F.substring(w, 1, k), F.lit("*"))) for k in STEMS]
    return F.array_distinct(F.concat(words, *stems))


def training_sample(labelled: DataFrame, per_class: int = TRAIN_DOCUMENTS) -> DataFrame:
    """At most ``per_class`` toxic and as many clean rows of (doc_id, toxic), picked by a hash of the id."""
    rows = labelled.select("doc_id", "toxic").where("doc_id IS NOT NULL")
    picked = [rows.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for label in (0, 1)]
    return picked[0].unionByName(picked[1]).distinct()


def significant_terms(texts: DataFrame, prior: float = 0.5, least_ratio: float = 24.0, least_weight: float = 4.0, max_terms: int = MAX_TERMS) -> tuple[dict[str, float], dict[int, int]]:
    """Log-odds of terms that toxic documents of (text, toxic) use significantly more, and the documents of each class.

    A term is significant if twice its log-likelihood ratio against equal use reaches
    ``least_ratio``; 24 stands for one false term in a million.  Terms under ``least_weight``
    are left out, as a long clean text gathers many of them.
    """
    sizes = {row["toxic"]: row["n"] for row in texts.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if not sizes.get(0) or not sizes.get(1):
        return {}, sizes
    words = F.array_distinct(F.regexp_extract_all(F.lower(F.coalesce("text", F.lit(""))), F.lit(r"(?U)\w+"), F.lit(0)))
    used = texts.select("toxic", words.alias("words")).select("toxic", F.explode(_terms(F.col("words"))).alias("term"))
    counts = used.groupBy("term").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good")).where("bad > 1")
    bad = F.log((F.col("bad") + prior) / (sizes[1] + prior - F.col("bad")))
    good = F.log((F.col("good") + prior) / (sizes[0] + prior - F.col("good")))
    used_by, share = F.col("bad") + F.col("good"), sizes[1] / (sizes[0] + sizes[1])
    surprise = F.col("bad") * F.log(F.col("bad") / (used_by * share))
    surprise += F.when(F.col("good") > 0, F.col("good") * F.log(F.col("good") / (used_by * (1 - share)))).otherwise(0)
    scored = counts.select("term", (bad - good).alias("weight"), (2 * surprise).alias("ratio"))
    kept = scored.where((F.col("ratio") >= least_ratio) & (F.col("weight") >= least_weight))
    return {row["term"]: row["weight"] for row in kept.orderBy(F.desc("ratio"), "term").limit(max_terms).collect()}, sizes


class _Weights(dict):
    """Word scores in any case, looked up once per distinct word: the word's own weight, else its longest known stem's."""

    def __init__(self, model: Model):
        super().__init__()
        self.model = model

    def __missing__(self, word: str) -> float:
        known, lower = self.model.weights, word.lower()
        found = known.get(lower, 0.0)
        for size in sorted(STEMS, reverse=True):
            if found:
                break
            if len(lower) > size:
                found = known.get(lower[:size] + "*", 0.0)
        if len(self) >= MEMO_WORDS:
            self.clear()
        self[word] = found
        return found


def maximal_segments(hits: list[tuple[int, float]], cost: float) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (first word, last word, score), in one pass over the scoring words.

    ``hits`` are the positions and weights of scoring words; each word between them costs
    ``cost``.  A new segment joins the nearest earlier one that starts from a lower running
    total, if the running total has risen since that one's end.  Links to such segments keep the
    search for them linear.
    """
    segments: list[list] = []  # first, last, total before, total after, nearest earlier segment with a lower total before
    total, last = 0.0, -1
    for place, weight in hits:
        total -= cost * (place - last - 1)
        current, last = [place, place, total, total + weight], place
        total += weight
        back = len(segments) - 1
        while True:
            while back >= 0 and segments[back][2] >= current[2]:
                back = segments[back][4]
            if back < 0 or segments[back][3] >= current[3]:
                break
            current[0], current[2], lower = segments[back][0], segments[back][2], segments[back][4]
            del segments[back:]
            back = lower
        segments.append([*current, back])
    return [(first, end, after - before) for first, end, before, after, _ in segments]


def find_passages(text: str, weights: _Weights) -> tuple[int, float, list[tuple[int, int, float]]]:
    """Words, log of the expected number of clean passages as strong, and every significant passage (character span, score)."""
    model = weights.model
    values = np.fromiter(map(weights.__getitem__, _TERM.findall(text)), dtype=np.float64)
    places = np.flatnonzero(values)
    base = math.log(model.scale * max(values.size, 1))
    if not places.size:
        return values.size, base, []
    segments = maximal_segments(list(zip(places.tolist(), values[places].tolist())), model.cost)
    found = [s for s in segments if base - model.rate * s[2] < 0] or [max(segments, key=lambda s: s[2])]
    log_e = base - model.rate * sum(s[2] for s in found)
    spans = [m.span() for m in _TERM.finditer(text)]
    return values.size, log_e, [(spans[a][0], spans[b][1], score) for a, b, score in found]


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Per document: doc_id, score (0 to 1), log_e, n_words and its strongest or significant passages.

    Null and empty texts have no words and get the score of a text without toxic terms.
    Repeated rows are scored one by one; only ``doc_id`` and ``text`` are read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = _Weights(model)
        schema = pa.schema([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])
        for batch in batches:
            rows = [find_passages(text.as_py() or "", weights) for text in batch.column(1)]
            passages = [[dict(zip(schema.names, span)) for span in row[2]] for row in rows]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([model.probability(row[1]) for row in rows], pa.float64()),
                    pa.array([row[1] for row in rows], pa.float64()),
                    pa.array([row[0] for row in rows], pa.int64()),
                    pa.array(passages, pa.list_(pa.struct(schema))),
                ],
                ["doc_id", "score", "log_e", "n_words", "passages"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, _SCORE_SCHEMA)


def _decay(share: float, weight: float, cost: float) -> float:
    """The rate at which clean scores thin out: share * e^(rate * weight) + (1 - share) * e^(-rate * cost) = 1."""
    low, high = 1e-6, 10.0
    for _ in range(80):
        middle = (low + high) / 2
        value = math.log(share) + middle * weight
        grown = math.exp(min(value, 50.0)) + (1 - share) * math.exp(-middle * cost)
        low, high = (middle, high) if grown < 1 else (low, middle)
    return low


def _best_cut(bins: list[tuple[float, int, int]]) -> float:
    """The log_e that parts toxic from clean documents with the fewest errors, from (log_e, toxic, clean) bins.

    Between equally good cuts it is the middle of the first gap.
    """
    bins = sorted(bins)
    errors = best = sum(toxic for _, toxic, _ in bins)
    cut = bins[0][0] - 1.0
    for place, (value, toxic, clean) in enumerate(bins):
        errors += clean - toxic
        if errors < best:
            best = errors
            cut = (value + bins[place + 1][0]) / 2 if place + 1 < len(bins) else value + 1.0
    return cut


def train(docs: DataFrame, labelled: DataFrame, per_class: int = TRAIN_DOCUMENTS, cost: float = 0.01) -> Model:
    """Fit a model on at most ``per_class`` documents of each class of ``labelled`` (doc_id, toxic 0 or 1).

    The sample bounds the terms and the work; without examples of both classes the model
    has no terms and calls every text clean.
    """
    texts = docs.select("doc_id", "text").join(F.broadcast(training_sample(labelled, per_class)), "doc_id").select("doc_id", "text", "toxic")
    texts = texts.checkpoint()
    weights, sizes = significant_terms(texts)
    if not weights:
        return Model({}, cost, 1.0, 1.0, cut=SURE - 1.0)
    typical = float(np.median(list(weights.values())))
    draft = Model(weights, cost, 1.0, 1.0)
    scored = score(texts, draft).join(texts.select("doc_id", "toxic"), "doc_id")
    clean = scored.where("toxic = 0").agg(F.sum("n_words").alias("words"), F.sum(F.size("passages")).alias("hits")).first()
    words = (clean["words"] or 0) + 1
    share = ((clean["hits"] or 0) + 0.5) / words
    rate = _decay(share, typical, cost)
    model = Model(weights, cost, rate, share * math.exp(rate * typical))
    binned = score(texts, model).join(texts.select("doc_id", "toxic"), "doc_id").groupBy(F.round(F.greatest("log_e", F.lit(SURE)), 1).alias("x"))
    bins = binned.agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good")).collect()
    return Model(weights, cost, rate, model.scale, _best_cut([(b["x"], b["bad"], b["good"]) for b in bins]))


def keep_clean(docs: DataFrame, model: Model) -> DataFrame:
    """The documents whose score is under 0.5, with their columns unchanged, judged row by row without a shuffle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = _Weights(model)
        for batch in batches:
            texts = batch.column(place)
            scores = [model.probability(find_passages(text.as_py() or "", weights)[1]) for text in texts]
            yield batch.filter(pa.array([score < 0.5 for score in scores], pa.bool_())).rename_columns(names)

    names, place = docs.columns, docs.columns.index("text")
    numbered = docs.toDF(*(f"c{k}" for k in range(len(names))))  # names with a dot cannot enter a Python step
    return numbered.mapInArrow(run, docs.schema)
