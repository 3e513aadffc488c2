"""Placement of documents on shards by a permutation-filled lookup table.

Each shard prefers the slots of a table of prime size in an order of its own.  Shards take
turns claiming their next free slot until the table is full, so each gets an equal share,
and adding or removing a shard moves few other slots.  A document's place is one lookup.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.workspace import whole_row

TABLE_SIZE = 65_537
SHARDS = tuple(f"shard-{n:03d}" for n in range(64))


def lookup_table(shards: Sequence[str], size: int = TABLE_SIZE) -> list[int]:
    """The index of the shard that owns each slot; ``size`` must be prime and at least the number of shards."""
    if not shards or len(set(shards)) < len(shards) or len(shards) > size:
        raise ValueError("shards must be distinct, at least one and no more than the table has slots")
    places = [zlib.crc32(f"{name}/offset".encode()) % size for name in shards]
    steps = [zlib.crc32(f"{name}/step".encode()) % (size - 1) + 1 for name in shards]
    table, free = [-1] * size, size
    while free:
        for shard in range(min(len(shards), free)):
            while table[places[shard]] >= 0:
                places[shard] = (places[shard] + steps[shard]) % size
            table[places[shard]] = shard
            free -= 1
    return table


def place(docs: DataFrame, shards: Sequence[str] = SHARDS, size: int = TABLE_SIZE) -> DataFrame:
    """Add ``shard`` to every document and bring those of a shard together; oversized shards are split over tasks.

    The key is doc_id, so no source or group of copies weighs on one shard.  Documents with a
    null doc_id are placed by their text, and with neither on the slot of an empty key.
    A column ``shard`` is replaced, others stay.  The table has ``size`` rows, whatever the data.
    """
    owners = F.split(F.lit(" ".join(map(str, lookup_table(shards, size)))), " ").cast("array<int>")
    names = F.array(*[F.lit(name) for name in shards])
    table = docs.sparkSession.range(1).select(F.posexplode(owners).alias("_slot", "_owner"))
    table = table.select("_slot", names[F.col("_owner")].alias("shard"))
    slot = F.pmod(F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), F.col("text"), F.lit(""))), F.lit(size)).cast("int")
    rows = docs.select(slot.alias("_slot"), whole_row(docs.drop("shard")).alias("row"))
    return rows.join(F.broadcast(table), "_slot").select("row.*", "shard").hint("rebalance", "shard")
