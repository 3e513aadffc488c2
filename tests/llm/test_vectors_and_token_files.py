"""Vector codes, centroid clusters and token files against plain Python.

All vectors and texts here are made up for these tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from shelfwatch.llm import centroid_clustering, token_store, vector_codes
from shelfwatch.llm.tokens import default_vocabulary, read_vocabulary
from shelfwatch.llm.word_tokens import word_encoder

VECTORS = "vec_id bigint, embedding array<float>, label int, vector string, cluster int, `a.b` int"


def vectors(spark, rows):
    """rows: (vec_id, embedding, label); further columns have names that the operators use themselves."""
    return spark.createDataFrame([(*row, "x", -1, 7) for row in rows], VECTORS)


def some_vectors(size, seed=5):
    rng = random.Random(seed)
    near = [[rng.uniform(-1, 1) for _ in range(size)] for _ in range(6)]
    rows = [(i, [x + rng.choice([0, 0, 0.01, -0.3]) for x in rng.choice(near)], rng.choice([0, 1, None])) for i in range(150)]
    odd = [None, [], [None] * size, [math.nan] * size, [math.inf] + [0.0] * (size - 1), [1e30] * size, [0.5] * (size - 1)]
    return [*rows, *[(200 + i, vector, 1) for i, vector in enumerate(odd)], (300, near[0], 0), (300, near[0], 0)]


def whole(rows, size):
    good = [(i, v, label) for i, v, label in rows if v and len(v) == size and all(x is not None and abs(x) < 1e6 for x in v)]
    return [(i, [math.floor(256 * float(np.float32(x))) for x in v], label) for i, v, label in good]


def distance(a, b):
    return sum((x - y) ** 2 for x, y in zip(a, b))


def best(vector, entries):
    return min((distance(vector, entry), number) for number, entry in enumerate(entries))


def means(members, entries):
    found = [[v for v in members if best(v, entries)[1] == number] for number in range(len(entries))]
    return [[sum(column) // len(own) for column in zip(*own)] if own else entry for own, entry in zip(found, entries)]


def test_vector_codes_equal_brute_force(spark):
    rows = some_vectors(12)
    kept = sorted(whole(rows, 12))
    books, errors, codes = [], [0] * len(kept), [""] * len(kept)
    for start in range(0, 12, 3):
        members = [v[start : start + 3] for _, v, _ in kept]
        entries = members[:8]
        for _ in range(2):
            entries = means(members, entries)
        for place, member in enumerate(members):
            lost, number = best(member, entries)
            errors[place] += lost
            codes[place] += f"{number:02x}"
        books += entries
    digest = hashlib.sha256(",".join(str(x) for entry in books for x in entry).encode()).hexdigest()
    by_label = {label: sum(e for e, row in zip(errors, kept) if row[2] == label) for label in (0, 1, None)}
    expected = sorted((row[0], code, error, by_label[row[2]], digest) for row, code, error in zip(kept, codes, errors))
    assert sorted(map(tuple, vector_codes.compress(vectors(spark, rows), parts=4, entries=8).collect())) == expected


def test_trie_finds_nearest_entries_when_nodes_are_expanded_in_blocks(monkeypatch):
    monkeypatch.setattr(vector_codes, "NODES_AT_ONCE", 3)
    rng = np.random.default_rng(2)
    parts, entries = rng.integers(-4, 4, (500, 4)), rng.integers(-4, 4, (9, 4))
    leaves, places = vector_codes.distinct_parts(parts)
    choice, lost = vector_codes.nearest_entries(leaves, entries)
    squares = ((parts[:, None] - entries) ** 2).sum(axis=2)
    assert (leaves[places] == parts).all() and len(leaves) == len(set(map(tuple, parts.tolist())))
    assert (choice[places] == squares.argmin(axis=1)).all() and (lost[places] == squares.min(axis=1)).all()


def test_clusters_equal_brute_force(spark):
    rows = some_vectors(8)
    kept = whole(rows, 8)
    by_digest = sorted(kept, key=lambda row: (hashlib.sha256(f"2:{row[0]}".encode()).hexdigest(), row[1]))
    centroids = [v for _, v, _ in by_digest[:7]]
    for _ in range(3):
        centroids = means([v for _, v, _ in kept], centroids)
    placed = [(i, *best(v, centroids)[::-1]) for i, v, _ in kept]
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    total = sum(lost for _, _, lost in placed)
    expected = [(i, c, lost, sum(x for _, other, x in placed if other == c), total, digests[c]) for i, c, lost in placed]
    found = centroid_clustering.cluster(vectors(spark, rows), clusters=7, rounds=3, dimensions=8)
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_vector_operators_take_few_and_no_vectors(spark):
    one, none = vectors(spark, [(4, [0.1] * 64, None)]), vectors(spark, [(4, None, None)])
    assert [(r.vec_id, r.code, r.error, r.label_error) for r in vector_codes.compress(one).collect()] == [(4, "00" * 16, 0, 0)]
    assert [(r.vec_id, r.cluster, r.inertia) for r in centroid_clustering.cluster(one).collect()] == [(4, 0, 0)]
    assert vector_codes.compress(none).count() == centroid_clustering.cluster(none).count() == 0


def test_codes_give_any_id_by_its_place():
    rng = np.random.default_rng(1)
    for size in (1, 63, 64, 65, 5000):
        ids = (2.0 ** rng.uniform(0, 32, size)).astype(np.uint32)
        codes, places = token_store.Codes(token_store.pack(ids)), rng.integers(0, size, 300)
        assert (codes[np.arange(size)] == ids).all() and (codes[places] == ids[places]).all()
    assert token_store.pack(np.zeros(0, np.uint32)) == []


TEXTS = [None, "", " \n", "It's 12 o'clock, l'été!", "DON'T  stop_me²", "\x00\x1c x\x85y İΣ", "<|endoftext|> a", "猫 и кот", "Lorem-ipsum " * 5000, "same", "same"]


def test_word_ids_equal_the_tokenizers_library():
    path = default_vocabulary("word_bpe_49k.json")
    library, own = Tokenizer.from_file(path), word_encoder(read_vocabulary(path))
    single = [f"a{chr(code)}b {chr(code)}'{chr(code)}1" for code in [*range(0x260), *range(0x2000, 0x20B0)]]
    for text in [*(text or "" for text in TEXTS), *single]:
        assert own.encode(text) == library.encode(text, add_special_tokens=False).ids, repr(text[:20])


def test_token_files_give_back_every_document_and_token(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_store, "READ_AT_ONCE", 1000)
    vocabulary = default_vocabulary("word_bpe_49k.json")
    library = Tokenizer.from_file(vocabulary)
    rows = [(3 * i, text, 0, "x") for i, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, part int, `a.b` string").repartition(3)
    token_store.write(docs, vocabulary, 1, str(tmp_path / "ids"))
    expected, stream = [], []
    for doc_id, text, *_ in rows:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        expected.append((doc_id, len(stream), len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        stream += ids
    assert sorted(map(tuple, token_store.documents(spark, str(tmp_path / "ids")).collect())) == expected

    places = [0, 1, 2, 40, 41, 900, len(stream) - 1]
    asked = spark.createDataFrame([(p,) for p in [*places, 40, -1, len(stream), None]], "place bigint")
    assert sorted(map(tuple, token_store.tokens_at(spark, str(tmp_path / "ids"), asked).collect())) == [(p, stream[p]) for p in places]
    token_store.write(docs.limit(0), vocabulary, 1, str(tmp_path / "none"))
    assert token_store.documents(spark, str(tmp_path / "none")).count() == 0
