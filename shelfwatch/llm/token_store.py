"""Token ids of a corpus in files that give any token without decoding a block.

Ids are split into chunks of a few bits.  The first level holds the lowest chunk of every id,
and one bit per id that tells whether the id goes on; the next level holds the next
chunks of those that do, and so on.  A directory of the bits set before every 64th id
leads from a place in one level to the place in the next, so frequent (low) ids take few
bits and each id is read by itself.

The files are Parquet, written and committed by Spark.  Each row is a segment: the documents of one stretch
of the order by doc_id, with their levels.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm.tokens import read_vocabulary
from shelfwatch.llm.word_tokens import word_encoder

# About two thirds of all ids of running text fit the first chunk, and every id of a usual vocabulary two.
FIRST_BITS = 10
NEXT_BITS = 6
SEGMENT_TOKENS = 1 << 19
READ_AT_ONCE = 1 << 18

_LEVELS = "levels array<struct<chunks:binary,goes_on:binary,before:binary>>"
_SEGMENT = f"part int, start bigint, n_tokens bigint, doc_ids array<bigint>, lengths array<bigint>, {_LEVELS}"


def _pack_chunks(chunks: np.ndarray, bits: int) -> bytes:
    """Numbers of ``bits`` bits each, one after another, with room to read three bytes at the last."""
    digits = (chunks[:, None] >> np.arange(bits, dtype=np.uint32)) & 1
    return np.packbits(digits.astype(np.uint8).ravel(), bitorder="little").tobytes() + bytes(3)


def pack(ids: np.ndarray) -> list[dict[str, bytes]]:
    """The levels of an array of ids."""
    levels, bits, rest = [], FIRST_BITS, ids.astype(np.uint32)
    while rest.size:
        goes_on = rest >> bits > 0
        flags = np.packbits(goes_on, bitorder="little").tobytes()
        words = np.frombuffer(flags + bytes(-len(flags) % 8), dtype="<u8")
        before = np.concatenate([[0], np.cumsum(np.bitwise_count(words[:-1]), dtype=np.uint32)])
        levels.append({"chunks": _pack_chunks(rest, bits), "goes_on": words.tobytes(), "before": before.astype("<u4").tobytes()})
        rest, bits = rest[goes_on] >> bits, NEXT_BITS
    return levels


class Codes:
    """Reads ids from packed levels at any places."""

    def __init__(self, levels: list[dict[str, bytes]]):
        self.levels = [
            (np.frombuffer(level["chunks"], "u1"), np.frombuffer(level["goes_on"], "<u8"), np.frombuffer(level["before"], "<u4"))
            for level in levels
        ]

    def __getitem__(self, places: np.ndarray) -> np.ndarray:
        """The ids at ``places``; only the bytes that hold them are looked at."""
        ids, asked, bits, shift = np.zeros(len(places), dtype=np.uint32), np.arange(len(places)), FIRST_BITS, 0
        for chunks, goes_on, before in self.levels:
            at = places * bits
            byte = at >> 3
            window = chunks[byte] | chunks[byte + 1].astype(np.uint32) << 8 | chunks[byte + 2].astype(np.uint32) << 16
            ids[asked] |= (window >> (at & 7).astype(np.uint32) & (1 << bits) - 1) << shift
            word, place = goes_on[places >> 6], (places & 63).astype(np.uint64)
            more = (word >> place & np.uint64(1)).astype(bool)
            if not more.any():
                break
            below = word[more] & ((np.uint64(1) << place[more]) - np.uint64(1))
            places, asked = before[places[more] >> 6].astype(np.int64) + np.bitwise_count(below), asked[more]
            shift, bits = shift + bits, NEXT_BITS
        return ids


def _segment(start: int, doc_ids: list[int | None], ids: list[np.ndarray]) -> pa.RecordBatch:
    lengths = [len(found) for found in ids]
    row = {"part": TaskContext.get().partitionId(), "start": start, "n_tokens": sum(lengths)}
    row |= {"doc_ids": doc_ids, "lengths": lengths, "levels": pack(np.concatenate(ids))}
    binary = pa.struct([("chunks", pa.binary()), ("goes_on", pa.binary()), ("before", pa.binary())])
    kinds = [pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(binary)]
    return pa.RecordBatch.from_arrays([pa.array([value], kind) for value, kind in zip(row.values(), kinds)], list(row))


def write(docs: DataFrame, vocabulary: str, end_id: int, path: str) -> None:
    """Encode every text, close it with ``end_id`` and write the ids in ascending doc_id order to ``path``.

    Null texts count as empty, so they have the end id alone.  Rows without a doc_id come
    first, and rows that share one follow one another by their texts.  A segment ends after the document that
    fills it.  Only ``doc_id`` and ``text`` are read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_encoder(shared.value).encode
        start, waiting, doc_ids, ids = 0, 0, [], []
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                doc_ids.append(doc_id.as_py())
                ids.append(np.array([*encode(text.as_py() or ""), end_id], dtype=np.uint32))
                waiting += len(ids[-1])
                if waiting >= SEGMENT_TOKENS:
                    yield _segment(start, doc_ids, ids)
                    start, waiting, doc_ids, ids = start + waiting, 0, [], []
        if ids:
            yield _segment(start, doc_ids, ids)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(run, _SEGMENT).write.parquet(path)


def _segments(spark: SparkSession, path: str) -> DataFrame:
    """The stored segments; ``start`` counts from the first token of the corpus.

    One number per writing task passes through the Spark driver.
    """
    stored = spark.read.schema(_SEGMENT).parquet(path)
    sizes = {row["part"]: row["size"] for row in stored.groupBy("part").agg(F.sum("n_tokens").alias("size")).collect()}
    before = np.cumsum([0, *(sizes.get(part, 0) for part in range(max(sizes, default=0)))])
    return stored.withColumn("start", F.col("start") + F.get(F.lit(before).cast("array<bigint>"), F.col("part")))


def documents(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored document: doc_id, start (tokens before it), n_tokens and ids_crc32, all read from the files."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for segment in batch.to_pylist():
                codes, lengths = Codes(segment["levels"]), np.array(segment["lengths"], dtype=np.int64)
                blocks = (np.arange(place, min(lengths.sum(), place + READ_AT_ONCE)) for place in range(0, lengths.sum(), READ_AT_ONCE))
                ids, starts = np.concatenate([codes[places] for places in blocks]).astype("<u4"), np.cumsum(lengths) - lengths
                checks = [zlib.crc32(ids[first:after]) for first, after in zip(starts.tolist(), (starts + lengths).tolist())]
                columns = [segment["doc_ids"], starts + segment["start"], lengths, checks]
                yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in columns], names)

    names = ["doc_id", "start", "n_tokens", "ids_crc32"]
    segments = _segments(spark, path).select("start", "doc_ids", "lengths", "levels")
    return segments.mapInArrow(run, ", ".join(f"{name} bigint" for name in names))


def tokens_at(spark: SparkSession, path: str, places: DataFrame) -> DataFrame:
    """(place, id) for every distinct number in column ``place`` of ``places``, counted from the corpus's first token.

    Places outside the corpus, and null ones, give no rows.  Places meet segments on the stretches of
    ``SEGMENT_TOKENS`` places that a segment touches; a segment gets each place at most once.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for segment in batch.to_pylist():
                found = np.array(segment["places"], dtype=np.int64)
                ids = Codes(segment["levels"])[found - segment["start"]]
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(ids, pa.int64())], ["place", "id"])

    segments = _segments(spark, path)
    last = F.col("start") + F.col("n_tokens") - 1
    stretches = F.sequence(F.floor(F.col("start") / SEGMENT_TOKENS), F.floor(last / SEGMENT_TOKENS))
    touched = segments.select("start", last.alias("last"), F.explode(stretches).alias("stretch"))
    asked = places.select(F.col("place").cast("long").alias("place")).distinct().withColumn("stretch", F.floor(F.col("place") / SEGMENT_TOKENS))
    within = asked.join(touched, "stretch").where(F.col("place").between(F.col("start"), F.col("last")))
    per_segment = within.groupBy("start").agg(F.collect_list("place").alias("places"))
    return per_segment.join(segments, "start").select("start", "places", "levels").mapInArrow(run, "place bigint, id bigint")
