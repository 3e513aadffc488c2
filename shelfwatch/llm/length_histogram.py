"""Exact length histogram: one row per encoded length, with sums that answer totals for every context limit."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.llm.tokens import encoder, read_vocabulary
from shelfwatch.llm.workspace import Workspace

BLOCK = 4096


def token_counts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """The number of tokens of every document (null text: 0)."""
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(shared.value).encode
        for batch in batches:
            counts = [len(encode(text.as_py() or "")) // 4 for text in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(counts, pa.int64())], ["n_tokens"])

    return docs.select("text").mapInArrow(run, "n_tokens bigint")


def histogram(lengths: DataFrame) -> DataFrame:
    """One row per distinct ``n_tokens``, as a context limit, with exact sums over all documents.

    documents: of exactly this length; longer_or_equal: of at least it; share_within: the
    share of documents up to it, which answers quantiles; total_tokens: in documents up to
    it; truncated_tokens: what remains of all documents if each is cut to this limit.  Sums
    run over blocks of lengths first, so no task needs the whole histogram.  The counts are
    written before they are summed, so that every text is encoded once.
    """
    counted = Workspace(lengths).save(lengths.groupBy("n_tokens").agg(F.count("*").alias("documents")))
    counted = counted.withColumn("tokens", F.col("documents") * F.col("n_tokens")).withColumn("block", F.floor(F.col("n_tokens") / BLOCK))
    totals = counted.groupBy("block").agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = totals.select(
        "block",
        F.coalesce(F.sum("documents").over(earlier), F.lit(0)).alias("documents_before"),
        F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("tokens_before"),
        F.sum("documents").over(everything).alias("all_documents"),
    )
    inside = Window.partitionBy("block").orderBy("n_tokens")
    summed = counted.join(before, "block").select(
        "n_tokens",
        "documents",
        "all_documents",
        (F.col("documents_before") + F.sum("documents").over(inside)).alias("within"),
        (F.col("tokens_before") + F.sum("tokens").over(inside)).alias("total_tokens"),
    )
    longer = F.col("all_documents") - F.col("within")
    return summed.select(
        "n_tokens",
        "documents",
        (longer + F.col("documents")).alias("longer_or_equal"),
        (F.col("within") / F.col("all_documents")).alias("share_within"),
        "total_tokens",
        (F.col("total_tokens") + longer * F.col("n_tokens")).alias("truncated_tokens"),
    )
