"""Operators that pass documents through keep columns of any name; small faults of scans and white space stay mended.

All texts here are made up for these tests.
"""

from __future__ import annotations

import random
import time

import numpy as np
import pytest
from tokenizers import Tokenizer

from shelfwatch.llm import ngram_join, quality, sharding, substring_dedup, toxicity
from shelfwatch.llm.tokens import default_vocabulary, encoder, read_vocabulary

OWN_NAMES = ["_id", "_cuts", "_kept", "_slot", "_row", "row", "cuts", "a.b", "set", "part"]


@pytest.fixture(scope="module")
def docs(spark):
    line = "The river was high in the spring and the old mill by the bridge stood in water for a week or more.\n"
    texts = [None, "", line + "It is now dry and open to all who want to see how flour was made in the past.", line, line]
    rows = [(k, text, "en", len(text or ""), *range(len(OWN_NAMES))) for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, ", ".join(["doc_id int, text string, lang string, n_chars bigint", *(f"`{name}` int" for name in OWN_NAMES)]))


def kept(found, docs, ids):
    assert found.columns == docs.columns
    rows = found.collect()
    assert sorted(row["doc_id"] for row in rows) == ids
    assert all(list(row)[4:] == list(range(len(OWN_NAMES))) for row in rows)
    return {row["doc_id"]: row["text"] for row in rows}


def test_columns_of_any_name_pass_through(spark, docs):
    assert kept(sharding.place(docs).drop("shard"), docs, [0, 1, 2, 3, 4])
    assert kept(quality.keep_good(docs), docs, [2, 3, 4])
    assert kept(toxicity.keep_clean(docs, toxicity.train(docs, spark.createDataFrame([], "doc_id int, toxic int"))), docs, [0, 1, 2, 3, 4])
    assert kept(ngram_join.keep_one(docs), docs, [0, 1, 2, 3])
    cleaned = kept(substring_dedup.remove_repeats(docs), docs, [0, 1, 2, 3, 4])
    assert cleaned[0] is None and cleaned[2].startswith("The river") and cleaned[3] == cleaned[4] == ""


def test_segment_scan_is_linear_and_maximal():
    def slow(size):
        start = time.process_time()
        toxicity.maximal_segments([(200 * k, 1.0) for k in range(size)], 0.01)
        return time.process_time() - start

    slow(1000)
    assert slow(200_000) < 40 * max(slow(20_000), 0.005)

    rng = random.Random(4)
    for _ in range(200):
        scores = [rng.choice([-0.5, -0.5, 1.0, 2.0]) for _ in range(12)]
        hits = [(k, score) for k, score in enumerate(scores) if score > 0]
        found = toxicity.maximal_segments(hits, 0.5)
        best = max((sum(scores[a : b + 1]) for a in range(12) for b in range(a, 12)), default=0)
        assert not hits or max(score for *_, score in found) == pytest.approx(best)


def test_white_space_is_that_of_the_tokenizer():
    path = default_vocabulary("byte_bpe_50k.json")
    library, own = Tokenizer.from_file(path), encoder(read_vocabulary(path))
    for text in [" \x85\x1c", "a \x1c b", "\x1f\x1f  x", "a　  b", "  \n\n x\t"]:
        assert np.frombuffer(own.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
