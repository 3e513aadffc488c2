"""Document fingerprints from prefix polynomial hashes.

Prefix sums of a text's characters times powers of a base, modulo two primes, give the hash
of any span in constant time.  They compare spans for equality and find longest common
extensions by binary search.  A fingerprint is the hash of the whole text followed by the
smallest span hashes, so equal texts have equal fingerprints and similar texts share spans.
A span of up to ``SPAN`` characters ends at every character; those at the start are shorter,
so even texts of a few characters share spans if they begin alike.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from shelfwatch.llm.words import mix

PRIMES = (2_147_483_629, 2_147_483_587)
BASE = 1_000_003
SPAN = 8
KEPT = 64

_powers: dict[tuple[int, int], np.ndarray] = {}


def _power_table(base: int, prime: int, size: int) -> np.ndarray:
    """base^0, base^1, ... modulo a prime, by doubling."""
    table = _powers.get((base, prime), np.ones(1, dtype=np.uint64))
    while table.size < size:
        table = np.concatenate([table, table * np.uint64(pow(base, table.size, prime)) % np.uint64(prime)])
    _powers[base, prime] = table
    return table


class PrefixHashes:
    """Hashes of all spans of a text, by code point offsets."""

    def __init__(self, text: str, primes: tuple[int, ...] = PRIMES):
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64) + np.uint64(1)
        self.size, self.primes, self.sums = codes.size, primes, []
        for prime in primes:
            sums = np.zeros(codes.size + 1, dtype=np.uint64)
            np.cumsum(codes * _power_table(BASE, prime, codes.size)[: codes.size] % np.uint64(prime), out=sums[1:])
            self.sums.append(sums)

    def spans(self, starts: np.ndarray, length: int | np.ndarray, which: int = 0) -> np.ndarray:
        """The hash modulo one prime of each span of ``length`` characters, one length for all or one for each."""
        prime, sums = self.primes[which], self.sums[which]
        inverse = _power_table(pow(BASE, -1, prime), prime, self.size + 1)
        return (sums[starts + length] - sums[starts]) % np.uint64(prime) * inverse[starts] % np.uint64(prime)

    def span(self, start: int, length: int) -> tuple[int, ...]:
        """The hash of one span modulo every prime."""
        return tuple(
            (int(sums[start + length]) - int(sums[start])) % prime * pow(BASE, -start, prime) % prime
            for prime, sums in zip(self.primes, self.sums)
        )

    def common_extension(self, start: int, other: PrefixHashes, other_start: int) -> int:
        """How many characters the texts share from these offsets on."""
        low, high = 0, min(self.size - start, other.size - other_start)
        while low < high:
            middle = (low + high + 1) // 2
            same = self.span(start, middle) == other.span(other_start, middle)
            low, high = (middle, high) if same else (low, middle - 1)
        return low


def fingerprint(text: str | PrefixHashes) -> str:
    """16 hex digits for the whole text, then 8 for each of its smallest distinct span hashes."""
    hashes = PrefixHashes(text) if isinstance(text, str) else text
    whole = "".join(f"{part:08x}" for part in hashes.span(0, hashes.size))
    if not hashes.size:
        return whole
    ends = np.arange(1, hashes.size + 1)
    lengths = np.minimum(ends, SPAN)
    mixed = mix(hashes.spans(ends - lengths, lengths)) >> np.uint64(32)
    if mixed.size > 8 * KEPT:  # repeated spans may leave too few distinct ones, then all are sorted
        least = np.unique(np.partition(mixed, 4 * KEPT)[: 4 * KEPT])
        mixed = least if least.size >= KEPT else mixed
    return whole + np.unique(mixed)[:KEPT].astype(">u4").tobytes().hex()


def add_fingerprints(docs: DataFrame, names: Mapping[str, str], starts: Mapping[str, tuple[str, str]] | None = None) -> DataFrame:
    """Replace each text column of ``names`` by its fingerprint, under the name given; null counts as the empty text.

    ``starts`` names further columns, each for two of the text columns: how many characters
    these share from the start.
    A text that the row before has in any of these columns is not fingerprinted again.
    """
    others = [c for c in docs.columns if c not in names]
    selected = docs.select(*[F.col(f"`{c}`") for c in others], *[F.col(f"`{text}`").alias(name) for text, name in names.items()])

    width, places = len(names), list(names)
    pairs = [(places.index(one), places.index(other)) for one, other in (starts or {}).values()]
    schema = StructType([*selected.schema.fields, *[StructField(name, LongType()) for name in starts or {}]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before: dict[str, tuple[PrefixHashes, str]] = {}
        for batch in batches:
            prints: list[list[str]] = [[] for _ in range(width)]
            shared: list[list[int]] = [[] for _ in pairs]
            for row in zip(*batch.columns[len(others) :]):
                texts = [value.as_py() or "" for value in row]
                known: dict[str, tuple[PrefixHashes, str]] = {}
                for text in texts:
                    if text not in known:
                        hashes = None if text in before else PrefixHashes(text)
                        known[text] = before[text] if hashes is None else (hashes, fingerprint(hashes))
                for column, text in zip(prints, texts):
                    column.append(known[text][1])
                for column, (one, other) in zip(shared, pairs):
                    column.append(known[texts[one]][0].common_extension(0, known[texts[other]][0], 0))
                before = known
            arrays = [pa.array(column, pa.string()) for column in prints] + [pa.array(column, pa.int64()) for column in shared]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(others)], *arrays], schema.names)

    return selected.mapInArrow(run, schema)


def add_fingerprint(docs: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """Replace the column ``text`` by its fingerprint ``name``; null counts as the empty text."""
    return add_fingerprints(docs, {text: name})


def _span_hashes(print_: Column) -> Column:
    return F.regexp_extract_all(F.substring(print_, 17, 8 * KEPT), F.lit(".{8}"), F.lit(0))


def likeness(one: Column, other: Column) -> Column:
    """The share of their spans that two fingerprinted texts have in common, 0 to 1, estimated from the smallest of both."""

    def compare(pair: Column) -> Column:
        least = F.slice(F.sort_array(F.array_union(pair["one"], pair["other"])), 1, KEPT)
        both = F.size(F.array_intersect(F.array_intersect(least, pair["one"]), pair["other"]))
        size = F.least(F.size(F.array_union(pair["one"], pair["other"])), F.lit(KEPT))
        return F.when(size == 0, 0.0).otherwise(2.0 * both / (size + both))

    pair = F.struct(_span_hashes(one).alias("one"), _span_hashes(other).alias("other"))
    return F.when(one == other, 1.0).otherwise(F.transform(F.array(pair), compare)[0])
