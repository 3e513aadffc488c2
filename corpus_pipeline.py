"""From crawled documents to packed training sequences, one stage after another.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame.  It is written as
Parquet and read again as the next stage's documents, so a lost executor or a failed stage
costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.llm import jobs, ngram_join, packing, quality, substring_dedup, toxicity
from shelfwatch.llm.tokens import default_vocabulary
from shelfwatch.session import fresh_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good(docs)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents scored under 0.5 by a toxicity model trained on the labelled ones among them."""
    model = toxicity.train(docs, jobs.read_table(spark, tables_dir, "labels"))
    return toxicity.keep_clean(docs, model)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every group of near duplicates."""
    jobs.checkpoint_dir(spark)
    return ngram_join.keep_one(docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one has already."""
    jobs.checkpoint_dir(spark)
    return substring_dedup.remove_repeats(docs)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The pieces of the remaining documents, placed in training sequences."""
    jobs.checkpoint_dir(spark)
    return packing.pack(packing.token_pieces(docs, default_vocabulary("byte_bpe_50k.json")))


STAGES = [
    ("quality rules", keep_good_quality),
    ("toxicity", drop_toxic),
    ("n-gram Jaccard join", keep_one_of_near_duplicates),
    ("substring dedup", remove_repeated_passages),
    ("best-fit packing", pack_into_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the stored documents and return the last one's result."""
    docs = jobs.read_table(spark, tables_dir, "documents")
    out_dir = fresh_dir(spark, "corpus_pipeline")
    for place, (_, stage) in enumerate(STAGES):
        path = f"{out_dir}/{place}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
