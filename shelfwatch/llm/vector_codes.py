"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

The distinct parts of a block of vectors, in lexicographic order, form a trie.  Parts that
start with the same components share the distances of these components to all entries, so
the trie is walked depth first and every node adds one component to what its parent has.  A
leaf takes the nearest entry and counts for all vectors that have the part.

Each task builds the tries of its own vectors.  A round of training therefore shuffles one row
of sums per task and entry, and encoding shuffles nothing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.vectors import integer_vectors
from shelfwatch.llm.workspace import Workspace

PARTS = 16
ENTRIES = 64
ROUNDS = 2
NODES_AT_ONCE = 4096
VECTORS_AT_ONCE = 1 << 16


def distinct_parts(parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct rows in lexicographic order, and for each row its place among them."""
    order = np.lexsort(parts.T[::-1])
    ordered = parts[order]
    new = np.ones(len(parts), dtype=bool)
    new[1:] = (ordered[1:] != ordered[:-1]).any(axis=1)
    places = np.empty(len(parts), dtype=np.int64)
    places[order] = np.cumsum(new) - 1
    return ordered[new], places


def nearest_entries(leaves: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry and its squared distance for every row of ``leaves``, which are distinct and sorted.

    Sibling nodes are expanded a bounded number at a time, so memory depends on the depth of
    the trie and not on its size.
    """
    choice, distance = np.zeros(len(leaves), dtype=np.int64), np.zeros(len(leaves), dtype=np.int64)
    differs = np.ones(leaves.shape, dtype=bool)
    differs[1:] = np.logical_or.accumulate(leaves[1:] != leaves[:-1], axis=1)

    def children(depth: int, first: np.ndarray, end: int, sums: np.ndarray) -> list[tuple]:
        """Blocks of the nodes below the given ones: (depth, first leaf of each, end, parent of each, parents' sums)."""
        starts = first[0] + np.flatnonzero(differs[first[0] : end, depth])
        parents = np.searchsorted(first, starts, side="right") - 1
        cuts = range(0, len(starts), NODES_AT_ONCE)
        ends = [*(int(starts[cut]) for cut in cuts[1:]), end]
        return [(depth, starts[cut : cut + NODES_AT_ONCE], stop, parents[cut : cut + NODES_AT_ONCE], sums) for cut, stop in zip(cuts, ends)]

    waiting = children(0, np.zeros(1, dtype=np.int64), len(leaves), np.zeros((1, len(entries)), dtype=np.int64)) if len(leaves) else []
    while waiting:
        depth, first, end, parents, sums = waiting.pop()
        sums = sums[parents] + (leaves[first, depth, None] - entries[:, depth]) ** 2
        if depth + 1 < leaves.shape[1]:
            waiting += reversed(children(depth + 1, first, end, sums))
        else:
            choice[first] = sums.argmin(axis=1)
            distance[first] = sums[np.arange(len(first)), choice[first]]
    return choice, distance


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Record batches brought together to blocks of some ten thousand rows."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        waiting.append(batch)
        if sum(map(len, waiting)) >= VECTORS_AT_ONCE:
            yield pa.Table.from_batches(waiting)
            waiting = []
    if waiting:
        yield pa.Table.from_batches(waiting)


def _matrix(block: pa.Table, codebooks: np.ndarray) -> np.ndarray:
    """The vectors of a block as an array (vector, part, component)."""
    values = block.column("vector").combine_chunks().flatten().to_numpy()
    return values.reshape(len(block), codebooks.shape[0], codebooks.shape[2])


def first_codebooks(vectors: DataFrame, parts: int, entries: int) -> np.ndarray:
    """(part, entry, component): the parts of the vectors with the smallest ids."""
    rows = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).collect()
    return np.array([row["vector"] for row in rows], dtype=np.int64).reshape(len(rows), parts, -1).transpose(1, 0, 2)


def trained(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Every entry replaced by the floored mean of the parts nearest to it; unused entries stay."""
    parts, entries, width = codebooks.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros((parts, entries), dtype=np.int64), np.zeros(codebooks.shape, dtype=np.int64)
        for block in _blocks(batches):
            matrix = _matrix(block, codebooks)
            for part in range(parts):
                leaves, places = distinct_parts(matrix[:, part])
                weights = np.bincount(places, minlength=len(leaves))
                choice, _ = nearest_entries(leaves, codebooks[part])
                np.add.at(counts[part], choice, weights)
                np.add.at(sums[part], choice, leaves * weights[:, None])
        used = np.argwhere(counts)
        columns = [used[:, 0], used[:, 1], counts[counts > 0], *sums[counts > 0].T]
        yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in columns], names)

    names = ["part", "entry", "members", *(f"sum_{place}" for place in range(width))]
    found = vectors.select("vector").mapInArrow(run, ", ".join(f"{name} bigint" for name in names))
    totals = [F.sum(F.col(name).cast("decimal(38,0)")) for name in names[2:]]
    changed = codebooks.copy()
    for row in found.groupBy("part", "entry").agg(*totals).collect():
        changed[row["part"], row["entry"]] = [int(total) // int(row[2]) for total in row[3:]]
    return changed


def encoded(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """(vec_id, label, code, error): two hex digits per part, and the squared distances to the entries summed over the parts."""
    parts = len(codebooks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            matrix = _matrix(block, codebooks)
            codes, errors = np.zeros((len(block), parts), dtype=np.uint8), np.zeros(len(block), dtype=np.int64)
            for part in range(parts):
                leaves, places = distinct_parts(matrix[:, part])
                choice, distance = nearest_entries(leaves, codebooks[part])
                codes[:, part] = choice[places]
                errors += distance[places]
            digits = [code.tobytes().hex() for code in codes]
            table = block.drop_columns("vector").append_column("code", pa.array(digits, pa.string())).append_column("error", pa.array(errors))
            yield from table.combine_chunks().to_batches()

    kept = vectors.select("vec_id", "label", "vector")
    schema = ", ".join(f"{name} {kind}" for name, kind in kept.drop("vector").dtypes)
    return kept.mapInArrow(run, f"{schema}, code string, error bigint")


def compress(df: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> DataFrame:
    """One row per complete vector: vec_id, code, error, label_error (error summed over equal labels) and codebooks_sha256.

    Up to 256 ``entries`` are allowed.  Vectors must have the length of the complete vector with the
    smallest vec_id whose length is a multiple of ``parts``; others are left out, as are
    incomplete ones.  Null labels count as equal.  Repeated rows are coded alike and count as
    often as they occur.  Only ``vec_id``, ``embedding`` and ``label`` are read.
    """
    vectors = integer_vectors(df, "embedding", "vec_id", "label").where(F.size("vector") % parts == 0)
    length = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "vector").select(F.size("vector")).first()
    length = length[0] if length else parts
    vectors = vectors.where(F.size("vector") == length)
    codebooks = first_codebooks(vectors, parts, entries) if vectors.head(1) else np.zeros((parts, 1, length // parts), dtype=np.int64)
    for _ in range(rounds):
        codebooks = trained(vectors, codebooks)
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()

    codes = Workspace(df).save(encoded(vectors, codebooks))
    by_label = codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    joined = codes.join(by_label, F.col("label").eqNullSafe(F.col("_label")))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
