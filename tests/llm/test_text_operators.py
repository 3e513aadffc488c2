"""Text operators against brute force, round trips and held-out rows.

All texts here, toxic and damaged ones included, are made up for these tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from shelfwatch.llm import (
    bpe,
    fingerprints,
    language,
    length_histogram,
    ngram_join,
    packing,
    quality,
    sharding,
    substring_dedup,
    toxicity,
)
from shelfwatch.llm.tokens import default_vocabulary
from shelfwatch.llm.words import hash_words

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, digest string"
SYLLABLES = "ba ce di fo gu la me ni po ru sa te vi zo".split()


def prose(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) + (".\n" if rng.random() < 0.05 else "") for _ in range(words))


def documents(spark, texts):
    rows = [(i, text, "xx", "made up", len(text or ""), None) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


ODD = [None, "", " \n\t", "word", "word", "é" * 3000, "a b c d e f g h " * 40, "\x1c Σ İ <|endoftext|> x y"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    base = prose(rng, 300)
    words = base.split(" ")
    near = [" ".join(rng.choice(SYLLABLES) if rng.random() < 0.02 else w for w in words) for _ in range(12)]
    shared = prose(rng, 70)
    holders = [f"{prose(rng, 150)} {shared} {prose(rng, 150)}" for _ in range(3)]
    return [*ODD, base, base, *near, *holders, *[prose(rng, rng.randint(1, 400)) for _ in range(30)]]


def test_quality_measures_equal_brute_force(spark, texts):
    word = re.compile(r"[^\x20\x09-\x0D]+")
    for row in quality.judge(documents(spark, texts)).collect():
        text = texts[row.doc_id] or ""
        words = word.findall(text)
        windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        covered = {i + k for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for k in range(8)}
        lines = [line for line in text.split("\n") if word.search(line)]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words))


def test_stop_words_are_asked_only_of_their_languages(spark):
    text = "Wczoraj wieczorem długo szukaliśmy starej mapy miasta, ponieważ nasza babcia chciała pokazać wnukom ulicę, przy której dawniej mieszkała razem ze swoimi rodzicami."
    docs = spark.createDataFrame([(k, text, lang) for k, lang in enumerate(["pl", "pl-PL", "en", "EN-gb", None])], "doc_id int, text string, lang string")
    assert {r.doc_id: r.kept for r in quality.judge(docs).collect()} == {0: True, 1: True, 2: False, 3: False, 4: False}
    assert {r.doc_id for r in quality.keep_good(docs).collect()} == {0, 1}
    assert quality.judge(docs.drop("lang")).where("kept").count() == 0


def test_links_equal_brute_force(spark, texts):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = [shingles(text) for text in texts]
    component = list(range(len(texts)))
    for i in range(len(sets)):
        for k in range(i):
            shared = len(sets[i] & sets[k])
            if shared and 100 * shared >= 75 * len(sets[i] | sets[k]):
                old, new = max(component[i], component[k]), min(component[i], component[k])
                component = [new if c == old else c for c in component]
    rows = {r.doc_id: r for r in ngram_join.link_documents(documents(spark, texts)).collect()}
    assert [rows[i].component_id for i in range(len(texts))] == component
    assert [rows[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert ngram_join.keep_one(documents(spark, texts)).count() == len(set(component))


def test_documents_that_share_a_passage_share_no_rare_shingle(spark):
    rng = random.Random(5)
    passages = [" ".join(str(rng.getrandbits(40)) for _ in range(180)) for _ in range(150)]
    texts = [" ".join(str(rng.getrandbits(40)) for _ in range(220)) + " " + passages[k % 150] for k in range(300)]
    others = [" ".join(str(rng.getrandbits(40)) for _ in range(400)) for _ in range(2500)]
    docs = documents(spark, texts + others)
    rare = ngram_join.rare_shingles(docs, ngram_join.shingle_counts(docs))
    assert rare.groupBy("token").count().where("count > 1").count() == 0


def test_repeated_passage_stays_in_its_first_document_only(spark, texts):
    docs = documents(spark, texts)
    passages = substring_dedup.repeated_passages(docs).collect()
    for row in passages:
        assert row.kept_doc_id <= row.doc_id and texts[row.doc_id][row.start : row.end].strip()
    cleaned = {r.doc_id: r for r in substring_dedup.remove_repeats(docs).collect()}
    assert len(cleaned) == len(texts)
    first, second, third = range(len(ODD) + 14, len(ODD) + 17)
    known, kept = set(), {}
    for i, text in enumerate(texts[: first + 1]):
        lines = [(re.findall(r"[^\x20\x09-\x0D]+", line.lower()), line) for line in re.findall(r"[^\n]*\n|[^\n]+", text or "")]
        kept[i] = "".join(line for words, line in lines if not words or (tuple(words) not in known and not known.add(tuple(words))))
    assert cleaned[first].text == kept[first]
    for i in (second, third):
        removed = len(texts[i].split()) - len(cleaned[i].text.split())
        assert 25 <= removed <= 71 and cleaned[i].n_chars == len(cleaned[i].text)


def test_short_lines_stay_in_their_first_place_only(spark):
    texts = ["Größe one\nRead  more here\nend", "é two\n read MORE here \nlast\nlast", "read more here", "we read more here now\n\nmore"]
    docs = documents(spark, texts)
    cleaned = {r.doc_id: r.text for r in substring_dedup.remove_repeats(docs).collect()}
    assert cleaned == {0: texts[0], 1: "é two\nlast\n", 2: "", 3: texts[3]}


def test_phrases_from_different_documents_are_no_passage(spark):
    rng = random.Random(6)
    words = prose(rng, 60).replace(".\n", "").split()
    cuts = [*substring_dedup.cut_units(hash_words(" ".join(words).encode())[2]), len(words)]
    phrases = [" ".join(words[max(a - 5, 0) : b + 5]) for a, b in zip(cuts, cuts[1:])]
    docs = documents(spark, [*[f"{prose(rng, 30)} {phrase} {prose(rng, 30)}" for phrase in phrases], " ".join(words)])
    assert substring_dedup.repeated_passages(docs).where(f"doc_id = {len(phrases)}").count() == 0


def test_encoding_equals_the_tokenizer_and_streams_with_bounded_lookahead(spark, texts):
    path = default_vocabulary("word_bpe_49k.json")
    known = Tokenizer.from_file(path)
    rng = random.Random(5)
    endless = ["".join(rng.choices("abcdehinorst", k=6000)), "the" * 2500]
    for row in bpe.round_trip(documents(spark, texts + endless), path).collect():
        ids = known.encode((texts + endless)[row.doc_id] or "", add_special_tokens=False).ids
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(known.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def least_bins(sizes, capacity):
    """A lower bound on the bins of any packing: long pieces need one each, short ones what room is left beside them."""

    def bound(short):
        alone = [n for n in sizes if n > capacity - short]
        long = [n for n in sizes if capacity // 2 < n <= capacity - short]
        rest = sum(n for n in sizes if short <= n <= capacity // 2)
        return len(alone) + len(long) + max(0, -(-(rest - len(long) * capacity + sum(long)) // capacity))

    return max(map(bound, range(capacity // 2 + 1)))


def test_packing_places_every_token_once(spark, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    known = Tokenizer.from_file(path)
    rows = packing.pack(packing.token_pieces(documents(spark, texts), path)).collect()
    for i, text in enumerate(texts):
        ids = known.encode(text or "", add_special_tokens=False).ids + [2]
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [r.length for r in pieces[1:]] == [1024] * (len(pieces) - 1) and sum(r.length for r in pieces) == len(ids)
        assert all(zlib.crc32(np.array(ids[r.start : r.start + r.length], "<u4").tobytes()) == r.ids_crc32 for r in pieces)
    bins: dict[int, list] = {}
    for r in rows:
        bins.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for members in bins.values():
        ends = np.cumsum([length for _, length in sorted(members)])
        assert ends[-1] <= 1024 and [offset for offset, _ in sorted(members)] == [0, *ends[:-1]]
    assert len(bins) <= least_bins([r.length for r in rows], 1024) + 1


def test_histogram_answers_every_limit(spark):
    lengths = [0, 0, 3, 5, 5, 9, 5000, 12000]
    rows = length_histogram.histogram(spark.createDataFrame([(n,) for n in lengths], "n_tokens bigint")).collect()
    assert len(rows) == len(set(lengths))
    for r in rows:
        assert r.truncated_tokens == sum(min(n, r.n_tokens) for n in lengths)
        assert r.longer_or_equal == sum(n >= r.n_tokens for n in lengths)
        assert r.total_tokens == sum(n for n in lengths if n <= r.n_tokens)


def test_shards_are_even_and_stable():
    names = [f"s{n}" for n in range(7)]
    table = sharding.lookup_table(names, 1009)
    assert max(Counter(table).values()) - min(Counter(table).values()) <= 1
    fewer = sharding.lookup_table(names[:-1], 1009)
    moved = sum(a != b for a, b in zip(table, fewer) if a != 6)
    assert moved < 0.2 * len(table)


def test_every_document_gets_one_shard(spark, texts):
    placed = sharding.place(documents(spark, texts))
    assert placed.count() == len(texts) and placed.where("shard IS NULL").count() == 0


def test_segments_equal_the_best_span():
    rng = random.Random(8)
    for _ in range(200):
        values = [rng.choice([0, 0, 0, 2.0, 5.0]) for _ in range(30)]
        hits = [(i, v) for i, v in enumerate(values) if v]
        scores = [v or -1.5 for v in values]
        best = max((sum(scores[i:k]) for i in range(30) for k in range(i + 1, 31)), default=0)
        assert not hits or max(s[2] for s in toxicity.maximal_segments(hits, 1.5)) == pytest.approx(best)


def test_toxicity_of_unseen_documents(spark):
    rng = random.Random(2)
    bad = [i % 3 == 0 for i in range(300)]
    texts = [prose(rng, 80) + (" grubface " + prose(rng, 5) + " snotling" if toxic else "") for toxic in bad]
    docs = documents(spark, texts + ODD)
    labels = spark.createDataFrame([(i, int(bad[i])) for i in range(200)] + [(299, None)], "doc_id bigint, toxic int")
    model = toxicity.train(docs, labels)
    scores = {r.doc_id: r for r in toxicity.score(docs, model).collect()}
    assert all((scores[i].score >= 0.5) == bad[i] for i in range(200, 300))
    assert toxicity.keep_clean(docs, model).count() == bad.count(False) + len(ODD)
    empty = toxicity.train(docs, labels.where("toxic = 0"))
    assert all(r.score < 0.5 for r in toxicity.score(docs, empty).collect())


def test_toxic_passage_beside_a_letter_that_grows_in_lower_case():
    model = toxicity.Model({"grubface": 9.0, "snotling": 9.0}, 0.01, 1.0, 1.0)
    text = "İstanbul İzmir GRUBFACE and Snotling İ"
    n_words, _, passages = toxicity.find_passages(text, toxicity._Weights(model))
    assert n_words == 6 and [text[a:b] for a, b, _ in passages] == ["GRUBFACE and Snotling"]


def test_language_mixture(spark):
    rng = random.Random(4)
    words = {"aa": "kwo zuk wuz okk kuzo", "bb": "lia eal nia lael aine"}
    texts = [(" ".join(rng.choices(words[lang].split(), k=40)), lang) for lang in ("aa", "bb") for _ in range(20)]
    model = language.train(spark.createDataFrame([*texts, ("zzz", None), (None, "aa")], "text string, lang string"))
    mixed = f"{texts[0][0]} {texts[30][0]}"
    rows = {r.doc_id: r for r in language.identify(documents(spark, [texts[5][0], texts[25][0], mixed, "12 !", None]), model).collect()}
    assert [rows[i].lang_pred for i in (0, 1, 3, 4)] == ["aa", "bb", "und", "und"]
    assert sorted(rows[2].languages) == ["aa", "bb"] and rows[2].score < 0.7
    long = " ".join(rng.choices(words["aa"].split(), k=20_000))
    shares = [language.mixture(text, model) for text in (long, f"{long} {' '.join(rng.choices(words['bb'].split(), k=300))}")]
    assert shares[0].tolist() == [1, 0] and 0.01 < shares[1][1] < 0.02


def test_fingerprints(spark, texts):
    one, other = fingerprints.PrefixHashes("xxabcdefgh"), fingerprints.PrefixHashes("abcdefzz")
    assert one.common_extension(2, other, 0) == 6 and one.span(2, 3) == other.span(0, 3) != other.span(1, 3)
    base = len(ODD)
    rows = {r.doc_id: r.fingerprint for r in fingerprints.add_fingerprint(documents(spark, texts).select("doc_id", "text")).collect()}
    assert rows[base] == rows[base + 1] and rows[0] == rows[1] and len(set(rows.values())) == len(set(t or "" for t in texts))
    pairs = spark.createDataFrame([(rows[base], rows[base]), (rows[base], rows[base + 2]), (rows[base], rows[len(texts) - 1])], "a string, b string")
    same, near, far = [r[0] for r in pairs.select(fingerprints.likeness(pairs.a, pairs.b)).collect()]
    assert same == 1.0 > near > 0.4 > 0.2 > far


def test_short_texts_that_begin_alike_share_spans(spark):
    texts = [("ab", "ax"), ("a small red box", "a small blue hat"), ("twenty-one characters", "twenty-one of the rest"), ("abc", "xyz")]
    pairs = spark.createDataFrame([tuple(map(fingerprints.fingerprint, pair)) for pair in texts], "a string, b string")
    *alike, apart = [r[0] for r in pairs.select(fingerprints.likeness(pairs.a, pairs.b)).collect()]
    assert all(0.3 < value < 1 for value in alike) and apart == 0


def test_empty_tables_give_empty_results(spark):
    docs = documents(spark, [])
    assert quality.judge(docs).count() == ngram_join.link_documents(docs).count() == substring_dedup.repeated_passages(docs).count() == 0
    assert packing.pack(packing.token_pieces(docs, default_vocabulary("byte_bpe_50k.json"))).count() == 0
    model = toxicity.train(docs, spark.createDataFrame([], "doc_id bigint, toxic int"))
    assert toxicity.score(docs, model).count() == language.identify(docs, language.train(docs)).count() == 0
