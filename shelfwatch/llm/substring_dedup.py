"""Lines and passages that repeat across documents: hashing of word ranges with global grouping of digests.

Every whole line is a range of words, however short.  Copied passages also start and end in
the middle of lines.  Texts are therefore cut into units of about seven words as well, at
places that depend only on the words around them, so a passage is cut alike wherever it
stands.  Consecutive units that together reach a minimum length form a range too.  A range
repeats only if all its words do, in the same order.  Words are compared after lower-casing
A-Z and with any white space between them.  The document with the smallest doc_id keeps each
range; in other documents it is removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.llm.words import character_offsets, hash_ranges, hash_runs, hash_words
from shelfwatch.llm.workspace import Workspace, whole_row

RADIUS = 3
MIN_WORDS = 25  # whole units inside a repeated passage of 50 words cover at least half of it

_LINE = np.uint64(0x9E3779B97F4A7C15)  # tells digests of lines from those of other ranges
_RANGES = "doc_id bigint, digest bigint, again boolean, first int, after int, start int, end int"


def cut_units(words: np.ndarray) -> np.ndarray:
    """Index of the first word of every unit: 0 and each place whose word pair has the least hash within ``RADIUS``."""
    pairs = hash_runs(words, 2)
    least = np.ones(max(pairs.size - 2 * RADIUS, 0), dtype=bool)
    middle = pairs[RADIUS : RADIUS + least.size]
    for step in range(1, RADIUS + 1):
        least &= middle < pairs[RADIUS - step : RADIUS - step + least.size]
        least &= middle <= pairs[RADIUS + step : RADIUS + step + least.size]
    return np.concatenate([[0], np.flatnonzero(least) + RADIUS])


def unit_ranges(cuts: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and word after the last of the shortest ranges of whole units with ``min_words`` words.

    From every unit one range goes forward and one back, so together they cover any longer
    run of units to both ends.  ``cuts`` are the first words of the units and the number of words.
    """
    places = np.arange(cuts.size)
    forward = np.searchsorted(cuts, cuts + max(min_words, 1))
    back = np.searchsorted(cuts, cuts - max(min_words, 1), side="right") - 1
    pairs = np.concatenate([(places * cuts.size + forward)[forward < cuts.size], (back * cuts.size + places)[back >= 0]])
    first, after = np.divmod(np.unique(pairs), cuts.size)
    return cuts[first], cuts[after]


def line_ranges(data: bytes, starts: np.ndarray) -> tuple[np.ndarray, ...]:
    """First word, word after the last, and byte span with its line break, of every line that has words."""
    breaks = np.flatnonzero(np.frombuffer(data, dtype=np.uint8) == 10) + 1
    line = np.searchsorted(breaks, starts, side="right")
    first = np.flatnonzero(np.diff(line, prepend=-1))
    edges = np.concatenate([[0], breaks, [len(data)]])
    return first, np.append(first[1:], starts.size), edges[line[first]], edges[line[first] + 1]


def text_ranges(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Every range of every document with its digest, words and code point span; ``again`` marks repeats in the document."""

    names = ["doc_id", "digest", "again", "first", "after", "start", "end"]

    def ranges_of(doc_id: int, text: str) -> tuple[np.ndarray, ...] | None:
        data = text.encode().lower()
        starts, ends, words = hash_words(data)
        if not words.size:
            return None
        first, after = unit_ranges(np.append(cut_units(words), words.size), min_words)
        lines = line_ranges(data, starts)
        digests = np.concatenate([hash_ranges(words, first, after), hash_ranges(words, *lines[:2]) ^ _LINE])
        columns = [np.concatenate(pair) for pair in zip((first, after, starts[first], ends[after - 1]), lines)]
        again = np.ones(digests.size, dtype=bool)
        again[np.unique(digests, return_index=True)[1]] = False
        columns[2:] = [character_offsets(data, places) for places in columns[2:]]
        numbers = [column.astype(np.int32) for column in columns]
        return np.full(digests.size, doc_id), digests.view(np.int64), again, *numbers

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                found = [ranges_of(i, text.as_py() or "") for i, text in zip(part.column(0).to_pylist(), part.column(1))]
                columns = [np.concatenate(column) for column in zip(*filter(None, found))]
                if columns:
                    yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], names)

    return docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text").mapInArrow(run, _RANGES)


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """One row per passage to remove: doc_id, start, end (code points of the original text), n_words, kept_doc_id.

    These are whole lines of any length, with their line break, and other passages from
    ``min_words`` words on; those that touch or overlap make one row.
    ``kept_doc_id`` is the smallest document that keeps any part of it; for a repeat inside
    one document it is that document.  Rows with equal doc_id count as one document.  Null
    and empty texts have no ranges, and rows without a doc_id are left alone.  Only ``doc_id``
    and ``text`` are read.
    """
    ranges = text_ranges(docs, min_words)
    keepers = ranges.groupBy("digest").agg(F.min("doc_id").alias("kept_doc_id"), F.max("doc_id").alias("last"), F.max("again").alias("any"))
    keepers = keepers.where("kept_doc_id < last OR any").select("digest", "kept_doc_id")
    repeated = ranges.join(keepers, "digest").where("doc_id > kept_doc_id OR again").drop("digest", "again")
    repeated = Workspace(docs).save(repeated)
    order = Window.partitionBy("doc_id").orderBy("first", "after")
    reached = F.max("after").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = repeated.withColumn("apart", F.coalesce(F.col("first") > reached, F.lit(False)).cast("int"))
    passages = apart.withColumn("passage", F.sum("apart").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return (
        passages.groupBy("doc_id", "passage")
        .agg(
            F.min("start").cast("long").alias("start"),
            F.max("end").cast("long").alias("end"),
            (F.max("after") - F.min("first")).cast("long").alias("n_words"),
            F.min("kept_doc_id").alias("kept_doc_id"),
        )
        .drop("passage")
    )


def remove_repeats(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The documents without their repeated passages and with ``n_chars`` brought up to date; every row and column stays."""
    spans = repeated_passages(docs, min_words).groupBy("doc_id")
    cuts = spans.agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("cuts"))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_row(docs).alias("row")).join(cuts, "doc_id", "left")
    original = F.col("row.text")
    pieces = F.transform(
        F.sequence(F.lit(0), F.size("cuts")),
        lambda k: F.substring(
            original,
            F.coalesce(F.get("cuts", k - 1)["end"], F.lit(0)).cast("int") + 1,
            (F.coalesce(F.get("cuts", k)["start"], F.length(original)) - F.coalesce(F.get("cuts", k - 1)["end"], F.lit(0))).cast("int"),
        ),
    )
    text = F.when(F.col("cuts").isNull(), original).otherwise(F.array_join(pieces, ""))
    cleaned = rows.select(F.col("row").withField("text", text).alias("row"))
    if "n_chars" in docs.columns:
        cleaned = cleaned.select(F.col("row").withField("n_chars", F.length("row.text").cast("long")).alias("row"))
    return cleaned.select("row.*")
