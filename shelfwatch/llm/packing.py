"""Best-fit packing of documents into training sequences by a grouping genetic algorithm.

Documents longer than a sequence are cut; all pieces but the first fill one.  The other
pieces are dealt to islands of a few thousand.  An island breeds packings: a child takes
whole well-filled bins from one parent, drops the other parent's bins that share a piece
with them, and places the displaced pieces where they fit best.  After each epoch, full bins are
settled.  The other bins migrate whole to new, fewer islands, where they take part in the
first packings.  The last epoch settles everything.
"""

from __future__ import annotations

import random
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.llm.tokens import encoder, read_vocabulary
from shelfwatch.llm.workspace import Workspace

CAPACITY = 1024
END_OF_TEXT = 2
ISLAND_PIECES = 4000
EPOCHS = 3
POPULATION = 4
CHILDREN = 12

_PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
Packing = list[list[int]]


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """Pieces of at most ``capacity`` tokens of every document, an end token added; only the first may be shorter."""
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))
    end = END_OF_TEXT.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(shared.value).encode
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(text.as_py() or "") + end
                total = len(ids) // 4
                cuts = [0, *range((total - 1) % capacity + 1, total + 1, capacity)]
                for piece, (start, stop) in enumerate(zip(cuts, cuts[1:])):
                    rows.append((doc_id, piece, start, stop - start, zlib.crc32(ids[4 * start : 4 * stop])))
            columns = list(zip(*rows)) or [[]] * 5
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, _PIECES)


def best_fit(bins: Packing, loose: Iterable[int], sizes: list[int], capacity: int) -> Packing:
    """Put each loose piece, long ones first, into the bin with the least room that still takes it."""
    room = sorted((capacity - sum(sizes[i] for i in members), place) for place, members in enumerate(bins))
    for item in sorted(loose, key=lambda i: -sizes[i]):
        found = bisect_left(room, (sizes[item], -1))
        if found == len(room):
            bins.append([item])
            insort(room, (capacity - sizes[item], len(bins) - 1))
        else:
            free, place = room.pop(found)
            bins[place].append(item)
            insort(room, (free - sizes[item], place))
    return bins


def fitness(bins: Packing, sizes: list[int], capacity: int) -> tuple[int, float]:
    """Fewer bins are better; among as many, uneven filling is, as it leaves room that can be used."""
    return -len(bins), sum((sum(sizes[i] for i in members) / capacity) ** 2 for members in bins)


def cross(giver: Packing, taker: Packing, sizes: list[int], capacity: int, rng: random.Random) -> Packing:
    """A child of two packings: the giver's best bins go in whole, displaced pieces are placed by best fit."""
    full = [members for members in giver if sum(sizes[i] for i in members) >= capacity - 1 and rng.random() < 0.5]
    moved = {i for members in full for i in members}
    kept, loose = [], []
    for members in taker:
        if moved.isdisjoint(members) and (sum(sizes[i] for i in members) == capacity or rng.random() < 0.7):
            kept.append(list(members))
        else:
            loose.extend(i for i in members if i not in moved)
    return best_fit([list(members) for members in full] + kept, loose, sizes, capacity)


def evolve(sizes: list[int], arrived: Packing, capacity: int = CAPACITY, seed: int = 0) -> Packing:
    """The best packing that an island finds; ``arrived`` are bins that migrated here whole."""
    rng = random.Random(seed)
    everything = range(len(sizes))
    people = [best_fit([], everything, sizes, capacity)]
    while len(people) < POPULATION:
        kept = [list(members) for members in arrived if rng.random() < 0.5]
        placed = {i for members in kept for i in members}
        people.append(best_fit(kept, [i for i in everything if i not in placed], sizes, capacity))
    people.sort(key=lambda bins: fitness(bins, sizes, capacity), reverse=True)
    least = -(-sum(sizes) // capacity)
    for _ in range(CHILDREN):
        if len(people[0]) <= least:
            break
        giver, taker = rng.sample(people, 2)
        people.append(cross(giver, taker, sizes, capacity, rng))
        people.sort(key=lambda bins: fitness(bins, sizes, capacity), reverse=True)
        people.pop()
    return people[0]


def _run_islands(items: DataFrame, islands: int, capacity: int) -> DataFrame:
    """Evolve every island of (item, length, bin) and return its best packing with the length of each bin."""

    def run(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches).sort_by("item")
        names, sizes = table["item"].to_pylist(), table["length"].to_pylist()
        arrived: dict[int, list[int]] = {}
        for place, name in enumerate(table["bin"].to_pylist()):
            arrived.setdefault(name, []).append(place)
        rows = []
        for members in evolve(sizes, list(arrived.values()), capacity):
            filled, name = sum(sizes[i] for i in members), min(names[i] for i in members)
            rows.extend((names[i], sizes[i], name, filled) for i in members)
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], ["item", "length", "bin", "filled"])

    dealt = items.select("item", "length", "bin", F.pmod(F.xxhash64("bin"), F.lit(islands)).alias("island"))
    return dealt.groupBy("island").applyInArrow(run, "item bigint, length bigint, bin bigint, filled bigint")


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add sequence_id and offset to pieces with a ``length`` of at most ``capacity``.

    Every row is placed, repeated ones too; an empty table gives an empty result.
    """
    work = Workspace(pieces)
    numbered = work.save(pieces.withColumn("_item", F.monotonically_increasing_id()))
    alone = numbered.where(F.col("length") == capacity).select(F.col("_item").alias("item"), F.col("_item").alias("bin"))
    waiting = numbered.where(F.col("length") < capacity).select(F.col("_item").alias("item"), "length", F.col("_item").alias("bin"))
    settled = [alone]
    for epoch in range(EPOCHS):
        islands = max(1, waiting.count() // ISLAND_PIECES)
        packed = work.save(_run_islands(waiting, islands, capacity))
        last = epoch == EPOCHS - 1 or islands == 1
        settled.append((packed if last else packed.where(F.col("filled") == capacity)).select("item", "bin"))
        if last:
            break
        waiting = packed.where(F.col("filled") < capacity).select("item", "length", "bin")
    places = settled[0]
    for more in settled[1:]:
        places = places.union(more)
    before = Window.partitionBy("bin").orderBy("_item").rowsBetween(Window.unboundedPreceding, -1)
    placed = numbered.join(places, F.col("_item") == F.col("item"))
    offset = F.coalesce(F.sum("length").over(before), F.lit(0)).cast("long")
    return placed.select(*pieces.columns, F.col("bin").alias("sequence_id"), offset.alias("offset"))
