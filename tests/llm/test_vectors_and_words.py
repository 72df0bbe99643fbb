"""Near embeddings, vector codes and spelling variants against brute force, on rows made up for these tests."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from ledgerwatch.llm.blocks import paired_blocks
from ledgerwatch.llm.components import components
from ledgerwatch.llm.embedding_groups import near_embeddings
from ledgerwatch.llm.spelling import spelling_variants
from ledgerwatch.llm.vector_codes import codebook_digest, compress_vectors

EMBEDDINGS = "vec_id long, embedding array<float>, label int, n_links string"
NONE = float("nan")


def components_of(links, nodes):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_components_of_chains_and_stars(spark):
    links = [(n, n + 1) for n in range(40)] + [(100, n) for n in range(101, 160)] + [(300, 200)]
    draw = random.Random(5)
    links = [draw.choice([(a, b), (b, a)]) for a, b in links]
    found = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert dict(map(tuple, found)) == components_of(links, {n for link in links for n in link})


def test_every_pair_of_a_large_group_meets_once(spark):
    entries = spark.createDataFrame([("large", n) for n in range(57)] + [("small", 1), ("small", 2)], "kind string, n long")
    groups = {}
    for row in paired_blocks(entries, "kind", "n", 10).collect():
        groups.setdefault((row["kind"], row["low"], row["high"]), []).append((row["block"], row["n"]))
    met = Counter()
    for (kind, low, high), rows in groups.items():
        met.update((kind, a, b) for x, a in rows for y, b in rows if a < b and (low == high or x != y))
    assert set(met.values()) == {1} and len(met) == 57 * 56 // 2 + 1
    assert max(map(len, groups.values())) < 57


@pytest.fixture(scope="module")
def vectors():
    """Random vectors with a dense group of near copies, exact copies, multiples, and odd ones."""
    draw = np.random.default_rng(3)
    rows = draw.normal(size=(900, 32))
    centre = draw.normal(size=32)
    rows[100:400] = centre + 0.12 * draw.normal(size=(300, 32))
    for n in range(500, 600):
        rows[n] = rows[n - 100] + draw.uniform(0.02, 0.5) * draw.normal(size=32)
    rows[700:740] = rows[7]
    rows[741] = 3 * rows[8]
    found = [(int(i), [float(np.float32(x)) for x in row], int(i) % 3 or None, "clash") for i, row in enumerate(rows)]
    odd = [None, [], [0.0] * 32, [1.0] * 31 + [NONE], [1.0, None], [math.inf] + [1.0] * 31]
    return found + [(1000 + n, vector, 1, None) for n, vector in enumerate(odd)]


def usable(vectors):
    return [(i, v) for i, v, *_ in vectors if v and all(x is not None and math.isfinite(x) for x in v) and any(v)]


def test_near_embeddings(spark, vectors):
    found = {row["vec_id"]: row for row in near_embeddings(spark.createDataFrame(vectors, EMBEDDINGS).repartition(4)).collect()}
    assert len(found) == len(vectors)
    known = usable(vectors)
    ids, rows = [i for i, _ in known], np.array([v for _, v in known])
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    near = rows @ rows.T >= 0.95
    np.fill_diagonal(near, False)
    links = {i: int(n) for i, n in zip(ids, near.sum(axis=1))}
    total = sum(links.values())
    assert sum(row["n_links"] for row in found.values()) >= 0.99 * total > 50_000
    assert all(row["n_links"] <= links.get(i, 0) for i, row in found.items())
    roots = components_of([(ids[a], ids[b]) for a, b in np.argwhere(near)], [i for i, *_ in vectors])
    assert sum(row["component_id"] == roots[i] for i, row in found.items()) >= 0.99 * len(found)
    assert all(row["kept"] == (row["component_id"] == i) for i, row in found.items())


def test_few_embeddings(spark):
    assert near_embeddings(spark.createDataFrame([], EMBEDDINGS)).count() == 0
    rows = [(5, [1.0, 0.0], 1, None), (6, [2.0, 0.0], 1, None), (9, None, 1, None)]
    found = near_embeddings(spark.createDataFrame(rows, EMBEDDINGS)).collect()
    assert sorted(map(tuple, found)) == [(5, 1, 5, True), (6, 1, 5, False), (9, 0, 9, True)]


def codes_by_hand(vectors, parts=8, entries=16, rounds=6):
    kept = {i: [math.floor(4096 * x) for x in v] for i, v, *_ in vectors
            if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    width = -(-max(map(len, kept.values())) // parts)
    cut = {i: [(v + [0] * (parts * width - len(v)))[p * width:(p + 1) * width] for p in range(parts)] for i, v in kept.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]
    distance = lambda x, y: sum((a - b) ** 2 for a, b in zip(x, y))
    nearest = lambda p, x: min(range(len(books[p])), key=lambda e: (distance(x, books[p][e]), e))
    for _ in range(rounds):
        for p in range(parts):
            chosen = {}
            for v in cut.values():
                chosen.setdefault(nearest(p, v[p]), []).append(v[p])
            for e, own in chosen.items():
                books[p][e] = [sum(column) // len(own) for column in zip(*own)]
    codes = {i: [nearest(p, v[p]) for p in range(parts)] for i, v in cut.items()}
    return {i: (code, sum(distance(cut[i][p], books[p][e]) for p, e in enumerate(code))) for i, code in codes.items()}, books


def test_vector_codes(spark, vectors):
    some = [row for row in vectors if row[0] % 4 == 0 or row[0] >= 690]
    expected, books = codes_by_hand(some)
    coded, found_books = compress_vectors(spark.createDataFrame(some, EMBEDDINGS).repartition(5))
    assert found_books.tolist() == books
    assert {row["vec_id"]: (row["codes"], row["error"]) for row in coded.collect()} == expected
    assert len(codebook_digest(found_books)) == 64


def test_codes_of_no_vectors(spark):
    coded, books = compress_vectors(spark.createDataFrame([(1, None, 1, None)], EMBEDDINGS))
    assert coded.count() == 0 and books.size == 0


def one_letter_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.mark.parametrize("index_words", [7, 20_000])
def test_spelling_variants(spark, monkeypatch, index_words):
    draw = random.Random(2)
    texts = [None, "", "123 \t", "x" * 5000 + " ", "Été été ÉTÉS"]
    stems = ["".join(draw.choices("abéZ", k=draw.choice([4, 5, 6, 9]))) for _ in range(40)]
    for _ in range(150):
        words = []
        for word in draw.choices(stems, weights=[1 / (n + 1) for n in range(40)], k=60):
            at = draw.randrange(len(word))
            words.append(draw.choice([word] * 4 + [word[:at] + word[at + 1:], word[:at] + "b" + word[at:], word[:at] + "é" + word[at + 1:]]))
        texts.append(draw.choice([" ", "-", "\n1"]).join(words))
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter(word for text in texts if text for word in
                     "".join(c if c.isalpha() else " " for c in text.translate(lower)).split())
    words = {word: n for word, n in counts.items() if len(word) >= 5 and n >= 3}
    expected = {}
    for word, n in words.items():
        near = sorted((-words[other], other) for other in words if one_letter_apart(word, other))
        form = near[0][1] if near and -near[0][0] >= 2 * n else None
        expected[word] = [form, n, len(near), words.get(form)]
    documents = spark.createDataFrame([(n, text, 1) for n, text in enumerate(texts)], "doc_id long, text string, n int").repartition(3)
    if index_words != 20_000:
        monkeypatch.setattr("ledgerwatch.llm.spelling.near_words.__defaults__", (index_words,))
    found = spelling_variants(documents).collect()
    assert len(found) == len(words) > 200
    for row in found:
        assert [row["form"], row["n"], row["n_near"], row["form_n"]] == expected[row["word"]]
        root = row["word"]
        while expected[root][0]:
            root = expected[root][0]
        assert row["root"] == root
    assert any(row["root"] not in (row["word"], row["form"]) for row in found)


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([(1, None)], "doc_id long, text string")).count() == 0
