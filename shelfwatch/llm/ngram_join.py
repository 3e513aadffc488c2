"""Exact Jaccard self-join over word shingles with a token-group matrix.

Two documents link when the shingles they share reach a given percentage of the shingles
they have together.  Comparing all pairs is avoided in four steps:

1. Documents with equal shingle sets become one *set*; everything below works on sets.
2. Shingles are put in one global order, rare ones first, by a count table of fixed size.
   Sets that link must share one of the first quarter of their shingles (at 75 percent).
   Each set is compared with one leader per such shingle, the
   set most like all others, and the sets found similar form
   *groups*.
3. The token-group matrix holds each group's union of rare shingles.  A set whose overlap
   with the union is too small cannot link to any member, so the group stays closed.
4. Sets are compared exactly with the members of the groups that remain open: first with a
   few typical members and, where no link turned up, with all members that are within reach
   by what both have in common with the group's leader.

Members of one group are connected already and need no further comparison.  That keeps the
work on thousands of near copies in proportion to their number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.llm.components import connect
from shelfwatch.llm.words import shingles
from shelfwatch.llm.workspace import Workspace, whole_row

PERCENT = 75
WORDS = 5
TYPICAL = 16
COUNTERS = 1 << 22
CHUNK = 1 << 16
FREQUENT = 128

_SETS = "doc_id bigint, n_shingles bigint, set bigint, check bigint"


def _levels(counts: np.ndarray) -> np.ndarray:
    """Counts as one byte each on a logarithmic scale, on which clearly more than the average is ``FREQUENT``."""
    return np.minimum(255, FREQUENT * np.log1p(counts) / np.log1p(2 * counts.mean() + 4)).astype(np.uint8)


def shingle_counts(docs: DataFrame, words: int = WORDS) -> np.ndarray:
    """How frequent the shingles in each of ``COUNTERS`` buckets are over all documents, as levels of one byte.

    Every task counts into a table of this size and sends its non-zero chunks, with counts up to 255, which are
    added up per chunk.  With few buckets, a passage that some dozens of documents share would drown among the
    unique shingles of a large table, and all these documents would be compared with each other.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, dtype=np.int32)
        for batch in batches:
            for text in batch.column(0):
                buckets = shingles(text.as_py(), words) & np.uint64(COUNTERS - 1)
                np.add.at(counts, buckets.view(np.int64), np.int32(1))
        chunks = np.minimum(counts, 255).astype(np.uint8).reshape(-1, CHUNK)
        used = np.flatnonzero(chunks.any(axis=1))
        tables = [chunks[k].tobytes() for k in used]
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(tables, pa.binary())], ["chunk", "counts"])

    def add(key: tuple, tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CHUNK, dtype=np.int32)
        for batch in tables:
            for table in batch.column(1):
                total += np.frombuffer(table.as_py(), dtype=np.uint8)
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([total.tobytes()], pa.binary())], ["chunk", "counts"])

    schema = "chunk int, counts binary"
    counts = np.zeros(COUNTERS, dtype=np.int32)
    for row in docs.select("text").mapInArrow(run, schema).groupBy("chunk").applyInArrow(add, schema).collect():
        counts[row["chunk"] * CHUNK : (row["chunk"] + 1) * CHUNK] = np.frombuffer(row["counts"], dtype=np.int32)
    return _levels(counts)


def _set_keys(tokens: np.ndarray, counts: np.ndarray) -> tuple[int, int]:
    """Two order-free hashes of a shingle set; the first is the smaller, the more of the shingles are frequent.

    Among many near copies the original has no shingles of its own, so it gets the smallest
    key.  It is then the leader, which all copies resemble more than they do each other.
    """
    frequent = counts[(tokens & np.uint64(COUNTERS - 1)).view(np.int64)] >= FREQUENT
    own = int(127 * (1 - frequent.mean())) if tokens.size else 127
    return own << 56 | int(tokens.sum()) >> 8, int((tokens * tokens).sum().view(np.int64))


def shingle_sets(docs: DataFrame, counts: np.ndarray, words: int = WORDS) -> DataFrame:
    """(doc_id, n_shingles, set, check): the size and the keys of every document's shingle set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingles(text.as_py(), words) for text in batch.column(1)]
            keys = [_set_keys(tokens, counts) for tokens in found]
            columns = [[tokens.size for tokens in found], [key[0] for key in keys], [key[1] for key in keys]]
            arrays = [pa.array(column, pa.int64()) for column in columns]
            yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], ["doc_id", "n_shingles", "set", "check"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, _SETS)


def _prefix(tokens: np.ndarray, counts: np.ndarray, percent: int) -> np.ndarray:
    """The rarest shingles of a set, of which it shares at least one with every set that it links to."""
    length = tokens.size - -(-percent * tokens.size // 100) + 1
    order = np.argsort(counts[(tokens & np.uint64(COUNTERS - 1)).view(np.int64)], kind="stable")
    return tokens[order[:length]]


def rare_shingles(docs: DataFrame, counts: np.ndarray, percent: int = PERCENT, words: int = WORDS) -> DataFrame:
    """(token, set): the rarest shingles of every document's set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, sets = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for text in batch.column(0):
                found = shingles(text.as_py(), words)
                if found.size:
                    tokens.append(_prefix(found, counts, percent))
                    sets.append(np.full(tokens[-1].size, _set_keys(found, counts)[0]))
            columns = [pa.array(np.concatenate(tokens).view(np.int64)), pa.array(np.concatenate(sets))]
            yield pa.RecordBatch.from_arrays(columns, ["token", "set"])

    return docs.select("text").mapInArrow(run, "token bigint, set bigint")


def _token_lists(docs: DataFrame, words: int) -> DataFrame:
    """(set, tokens) of documents (set, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = [shingles(text.as_py(), words).view(np.int64) for text in batch.column(1)]
            offsets = np.cumsum([0, *map(len, lists)]).astype(np.int32)
            tokens = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([*lists, np.zeros(0, np.int64)])))
            yield pa.RecordBatch.from_arrays([batch.column(0), tokens], ["set", "tokens"])

    return docs.select("set", "text").mapInArrow(run, "set bigint, tokens array<bigint>")


def _lists_of(sets: DataFrame, docs: DataFrame, firsts: DataFrame, words: int) -> DataFrame:
    """(set, tokens) of the given sets, from one document each."""
    return _token_lists(docs.join(firsts.join(sets, "set", "left_semi").select("doc_id", "set"), "doc_id"), words)


def _least_shared(percent: int, size: Column, other: Column) -> Column:
    """How many of their rare shingles two linked sets of these sizes share at least."""
    share = percent / 100
    return F.greatest(F.lit(1.0), share / (1 + share) * (size + other) - share * F.greatest(size, other) - 1e-6)


def _sizes_fit(percent: int) -> Column:
    """Whether sets of size_a and size_b shingles can link at all."""
    return 100 * F.least("size_a", "size_b") >= percent * F.greatest("size_a", "size_b")


def _similar(pairs: DataFrame, docs: DataFrame, firsts: DataFrame, percent: int, words: int, work: Workspace) -> DataFrame:
    """The pairs (a, b) of sets whose shared shingles reach ``percent`` of their union."""
    pairs = work.save(pairs.select("a", "b"))
    used = pairs.select(F.col("a").alias("set")).union(pairs.select("b")).distinct()
    lists = work.save(_lists_of(used, docs, firsts, words))
    left = lists.select(F.col("set").alias("a"), F.col("tokens").alias("_a"))
    right = lists.select(F.col("set").alias("b"), F.col("tokens").alias("_b"))
    shared, total = F.size(F.array_intersect("_a", "_b")), F.size("_a") + F.size("_b")
    links = work.save(pairs.join(left, "a").join(right, "b").where(100 * shared >= percent * (total - shared)).select("a", "b"))
    work.drop(lists)
    return links


def _stars(shared: DataFrame, sizes: DataFrame, percent: int) -> DataFrame:
    """Pairs of a set and the leader of many of its rare shingles."""
    found = shared.where("set <> leader").groupBy(F.col("set").alias("a"), F.col("leader").alias("b")).count()
    sized = found.join(sizes.toDF("a", "size_a"), "a").join(sizes.toDF("b", "size_b"), "b")
    enough = F.col("count") >= _least_shared(percent, F.col("size_a"), F.col("size_b"))
    return sized.where(_sizes_fit(percent) & enough).select("a", "b")


def _open_groups(shared: DataFrame, groups: DataFrame, percent: int, work: Workspace) -> DataFrame:
    """Rows (a, size_a, own, group): sets, their own group and another one whose union of rare shingles overlaps enough.

    ``groups`` has set, group and size.  Of two groups, the smaller one's sets are compared
    with the larger one's union, if any member can have a fitting size.  Of the m shingles that a set has in common
    with other groups, it shares at least some number c with a group that is open to it.  One of any m - c + 1 of them
    is therefore enough to find the group, and those in the fewest groups are taken; the full
    overlap is counted only for the pairs found.
    """
    extent = groups.groupBy("group").agg(F.count("*").alias("members"), F.min("size").alias("low"), F.max("size").alias("high"))
    placed = work.save(shared.join(groups, "set"))
    unions = placed.select("token", "group").distinct()
    spread = unions.groupBy("token").agg(F.count("*").alias("groups")).where("groups > 1")
    common = work.save(placed.join(spread, "token"))
    matrix = common.select("token", "group").distinct().join(extent, "group")
    by_spread, sizes = Window.partitionBy("set").orderBy("groups", "token"), extent.select(F.col("group").alias("own"), F.col("members").alias("own_members"))
    ranked = common.withColumn("place", F.row_number().over(by_spread)).withColumn("several", F.count("*").over(Window.partitionBy("set")))
    queries = ranked.withColumnRenamed("group", "own").join(sizes, "own").drop("groups")

    # The least number needed is smallest at one end of the sizes that a linked member can have.
    low = F.greatest(F.col("low"), F.ceil(percent * F.col("size") / 100))
    high = F.least(F.col("high"), F.floor(100 * F.col("size") / percent))
    needed = F.least(_least_shared(percent, F.col("size"), low), _least_shared(percent, F.col("size"), high))
    smaller = F.struct("own_members", "own") < F.struct(F.col("members").alias("own_members"), F.col("group").alias("own"))
    looked_up = F.col("place") <= F.col("several") - F.ceil(needed) + 1
    found = queries.join(matrix, (queries["token"] == matrix["token"]) & smaller & (low <= high) & looked_up)
    pairs = found.select("set", "size", "own", "group", needed.alias("needed")).distinct()
    asked = pairs.join(common.select("token", "set"), "set").join(common.select("token", "group").distinct(), ["token", "group"], "left_semi")
    overlap = asked.groupBy("set", "size", "own", "group", "needed").count().where("count >= needed")
    near = work.save(overlap.select(F.col("set").alias("a"), F.col("size").alias("size_a"), "own", "group"))
    work.drop(placed, common)
    return near


def _with_members(opened: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of a set and a member of a group that is open to it."""
    pairs = opened.join(members.select("group", F.col("set").alias("b"), F.col("size").alias("size_b")), "group")
    return pairs.where(_sizes_fit(percent)).select("a", "b")


def _within_reach(apart: DataFrame, groups: DataFrame, docs: DataFrame, firsts: DataFrame, percent: int, words: int, work: Workspace) -> DataFrame:
    """Pairs (a, b) of a set and those members of an open group that it can link to, judged by the group's leader.

    Two sets share at most what both have in common with the leader, plus what they share
    outside it.  The latter is bounded by the set's overlap with the union of all that the
    members have outside the leader.
    """
    members = groups.join(apart.select("group").distinct(), "group", "left_semi").select("group", "set", F.lit(False).alias("asks"))
    placed = work.save(members.union(apart.select("group", F.col("a").alias("set"), F.lit(True))))
    lists = work.save(_lists_of(placed.select("set").distinct(), docs, firsts, words))
    leaders = lists.select(F.col("set").alias("group"), F.col("tokens").alias("_leader"))
    inside, outside = F.size(F.array_intersect("tokens", "_leader")), F.array_except("tokens", "_leader")
    split = placed.join(lists, "set").join(leaders, "group")
    split = work.save(split.select("group", "set", "asks", inside.alias("inside"), outside.alias("outside")))
    work.drop(lists)

    union = split.where("NOT asks").select("group", F.explode("outside").alias("token")).distinct()
    asked = split.where("asks").select("group", "set", F.explode("outside").alias("token"))
    common = asked.join(union, ["group", "token"]).groupBy("group", "set").count()
    sets = split.where("asks").join(common, ["group", "set"], "left").select(
        "group", F.col("set").alias("a"), F.col("inside").alias("in_a"), F.size("outside").alias("out_a"), F.coalesce("count", F.lit(0)).alias("common")
    )
    others = split.where("NOT asks").select("group", F.col("set").alias("b"), F.col("inside").alias("in_b"), F.size("outside").alias("out_b"))
    shared = F.least("in_a", "in_b") + F.least("common", "out_b")
    total = F.col("in_a") + F.col("out_a") + F.col("in_b") + F.col("out_b")
    return sets.join(others, "group").where(100 * shared >= percent * (total - shared)).select("a", "b")


def _typical_members(groups: DataFrame) -> DataFrame:
    """Up to ``TYPICAL`` members of each group: the one with the smallest key of each slice."""
    slices = groups.groupBy("group", F.pmod("set", F.lit(TYPICAL)).alias("slice"))
    return slices.agg(F.min("set").alias("set"), F.min_by("size", "set").alias("size"))


def _still_apart(opened: DataFrame, links: DataFrame, groups: DataFrame) -> DataFrame:
    """The rows of ``opened`` whose two groups have no link yet."""
    own = groups.select(F.col("set").alias("a"), F.col("group").alias("own"))
    joined = links.join(own, "a").join(groups.select(F.col("set").alias("b"), "group"), "b")
    return opened.join(joined.select("own", "group").distinct(), ["own", "group"], "left_anti")


def _group(sets: DataFrame, links: DataFrame, work: Workspace) -> DataFrame:
    """Add each set's group; a set without links is its own group."""
    found = connect(links, work).select(F.col("node").alias("set"), F.col("component").alias("group"))
    return work.save(sets.join(found, "set", "left").withColumn("group", F.coalesce("group", "set")))


def link_documents(docs: DataFrame, percent: int = PERCENT, words: int = WORDS) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id (the smallest doc_id reachable by links, itself included).

    Texts with fewer words than a shingle count as one shingle.  Null texts and texts
    without words have no shingles and link to nothing, not even to each other.  Repeated
    rows stay and share their component.  Only ``doc_id`` and ``text`` are read.
    """
    work = Workspace(docs)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    counts = shingle_counts(docs, words)
    sets = work.save(shingle_sets(docs, counts, words))
    firsts = sets.where("n_shingles > 0").groupBy("set", "check").agg(F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("size"))
    firsts = work.save(firsts)

    rare = work.save(rare_shingles(docs, counts, percent, words))
    leaders = rare.groupBy("token").agg(F.min("set").alias("leader"), F.max("set").alias("last")).where("leader < last")
    shared = work.save(rare.join(leaders.select("token", "leader"), "token").distinct())
    work.drop(rare)

    sizes = firsts.select("set", "size")
    links = _similar(_stars(shared, sizes, percent), docs, firsts, percent, words, work)
    groups = _group(sizes, links, work)
    opened = _open_groups(shared.select("token", "set"), groups, percent, work)
    near = _similar(_with_members(opened, _typical_members(groups), percent), docs, firsts, percent, words, work)
    apart = _still_apart(opened, near, groups)
    apart = work.save(apart)
    late = _similar(_within_reach(apart, groups, docs, firsts, percent, words, work), docs, firsts, percent, words, work)
    named = _group(firsts, links.union(near).union(late), work)
    work.drop(shared, groups)

    smallest = named.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    component = named.join(smallest, "group").select("set", "check", "component_id")
    result = sets.join(component, ["set", "check"], "left")
    return result.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one(docs: DataFrame, percent: int = PERCENT, words: int = WORDS) -> DataFrame:
    """Documents without their near duplicates: each component keeps the document with the smallest doc_id.

    Of rows with equal doc_id one stays.  Rows without a doc_id cannot be told apart, so all of them stay.
    """
    rows = docs.select("doc_id", whole_row(docs).alias("row"))
    first = link_documents(docs, percent, words).where("doc_id = component_id").select("doc_id").distinct()
    kept = rows.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.union(rows.where("doc_id IS NULL")).select("row.*")
