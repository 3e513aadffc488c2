"""Corpus jobs: (spark, tables_dir) -> DataFrame over the stored documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm import (
    bpe,
    centroid_clustering,
    language,
    length_histogram,
    ngram_join,
    packing,
    quality,
    sharding,
    substring_dedup,
    token_store,
    toxicity,
    vector_codes,
)
from shelfwatch.llm.tokens import default_vocabulary
from shelfwatch.session import checkpoint_dir, fresh_dir


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A stored table; also registers the shared checkpoint folder, which the operators use."""
    checkpoint_dir(spark)
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A stable fold number of each document."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document by a model that never sees the documents of fold 0 of 5.

    Returns doc_id, held_out (that fold), score (0 to 1), predicted (1 from 0.5) and the
    number of toxic passages found.
    """
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels")
    model = toxicity.train(docs, labels.where(_fold(5) != 0))
    return toxicity.score(docs, model).select(
        "doc_id",
        (_fold(5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.size("passages").alias("n_passages"),
    )


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of every document and whether it passes the quality rules."""
    return quality.judge(read_table(spark, tables_dir, "documents"))


def link_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the smallest doc_id it reaches over links of at least 75 percent shared five-word shingles."""
    return ngram_join.link_documents(read_table(spark, tables_dir, "documents"))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the shard it belongs to, those of a shard together."""
    return sharding.place(read_table(spark, tables_dir, "documents"))


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The languages of every document by a model that never sees the documents of fold 2 of 4.

    Returns doc_id, held_out (that fold), lang_pred, score and all languages found.
    """
    docs = read_table(spark, tables_dir, "documents")
    model = language.train(docs.where(_fold(4) != 2))
    return language.identify(docs, model).withColumn("held_out", _fold(4) == 2)


def find_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages that an earlier document has already, with their place in the original text."""
    return substring_dedup.repeated_passages(read_table(spark, tables_dir, "documents"))


def round_trip_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and digest of every document's word-level BPE ids, and the digest of the text they decode to."""
    return bpe.round_trip(read_table(spark, tables_dir, "documents"), default_vocabulary("word_bpe_49k.json"))


def pack_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence of at most 1024 tokens."""
    docs = read_table(spark, tables_dir, "documents")
    return packing.pack(packing.token_pieces(docs, default_vocabulary("byte_bpe_50k.json")))


def count_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token totals of the corpus for every context limit at which they change."""
    docs = read_table(spark, tables_dir, "documents")
    return length_histogram.histogram(length_histogram.token_counts(docs, default_vocabulary("byte_bpe_50k.json")))


def store_token_ids(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the word-level BPE ids of every document, each closed by id 1, and read back where they lie and their checksums."""
    path = out_dir or fresh_dir(spark, "token_ids")
    token_store.write(read_table(spark, tables_dir, "documents"), default_vocabulary("word_bpe_49k.json"), 1, path)
    return token_store.documents(spark, path)


def compress_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every complete embedding as a code of 16 codebook entries, with what the code loses."""
    return vector_codes.compress(read_table(spark, tables_dir, "embeddings"))


def cluster_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every complete embedding, among 40."""
    return centroid_clustering.cluster(read_table(spark, tables_dir, "embeddings"))
