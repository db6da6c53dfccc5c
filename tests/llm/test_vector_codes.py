import math
import random

import numpy as np
import pytest

from epitables.llm import queries, vector_codes


def brute(vectors, parts, entries, rounds):
    """Codes, errors and codebooks by comparing every part with every entry."""
    rows = {i: [math.floor(256 * x) for x in v] for i, v in sorted(vectors.items())}
    width = len(next(iter(rows.values()))) // parts
    cut = {i: [tuple(v[p * width : (p + 1) * width]) for p in range(parts)] for i, v in rows.items()}
    books = [[c[p] for c in list(cut.values())[:entries]] for p in range(parts)]

    def away(a, b):
        return sum((x - y) ** 2 for x, y in zip(a, b))

    def nearest(c, p):
        return min(range(len(books[p])), key=lambda e: (away(c[p], books[p][e]), e))

    for _ in range(rounds):
        for p in range(parts):
            members = [[] for _ in books[p]]
            for c in cut.values():
                members[nearest(c, p)].append(c[p])
            books[p] = [tuple(sum(x) // len(m) for x in zip(*m)) if m else old for m, old in zip(members, books[p])]
    codes = {i: [nearest(c, p) for p in range(parts)] for i, c in cut.items()}
    errors = {i: sum(away(c[p], books[p][codes[i][p]]) for p in range(parts)) for i, c in cut.items()}
    return {i: bytes(c).hex() for i, c in codes.items()}, errors, books


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    values = [k / 32 for k in range(-20, 21)] + [0.013, -0.0001]
    vectors = {i: [rng.choice(values) for _ in range(32)] for i in rng.sample(range(1000), 300)}
    ids = list(vectors)
    vectors[ids[1]] = vectors[ids[0]]
    vectors[ids[2]] = [0.0] * 32
    odd = [(2001, None), (2002, [math.nan] + [0.1] * 31), (2003, [None] + [0.1] * 31), (2004, [math.inf] * 32), (2005, []), (2006, [0.5])]
    return vectors, [(i, v, i % 4 or None) for i, v in vectors.items()] + [(i, v, 1) for i, v in odd]


def test_equals_brute_force(spark, rows, tmp_path):
    vectors, table = rows
    spark.createDataFrame(table, "vec_id long, embedding array<float>, label int").write.parquet(str(tmp_path / "embeddings.parquet"))
    got = {r.vec_id: r for r in queries.vector_codes_by_label(spark, str(tmp_path)).collect()}
    codes, errors, books = brute({i: [float(np.float32(x)) for x in v] for i, v in vectors.items()}, 16, 64, 2)
    assert {i: r.code for i, r in got.items()} == codes
    assert {i: r.error for i, r in got.items()} == errors
    by_label = {k: sum(e for i, e in errors.items() if i % 4 == k) for k in range(4)}
    assert all(r.label_error == by_label[i % 4] for i, r in got.items())
    import hashlib

    text = ",".join(str(x) for book in books for entry in book for x in entry)
    assert {r.codebooks_sha256 for r in got.values()} == {hashlib.sha256(text.encode()).hexdigest()}


def test_trie_equals_all_distances():
    rng = np.random.default_rng(1)
    rows, book = rng.integers(-6, 6, (9000, 4)), rng.integers(-6, 6, (20, 4))
    leaves, best, away, leaf = vector_codes.nearest_entries(rows, book)
    all_away = ((rows[:, None] - book) ** 2).sum(axis=2)
    assert (leaves[leaf] == rows).all() and len(leaves) == len(np.unique(rows, axis=0)) > 4096
    assert (best[leaf] == all_away.argmin(axis=1)).all() and (away[leaf] == all_away.min(axis=1)).all()


def test_few_vectors_uneven_parts_and_huge_components(spark):
    columns = "vec_id long, embedding array<double>"
    settings = vector_codes.Settings(parts=2, entries=4)
    table = spark.createDataFrame([(1, [1.0, 2.0, 3.0]), (1, [1.0, 2.0, 3.0]), (None, [1e300, 0.0, -1e300])], columns)
    books = vector_codes.fit(table, settings)
    assert books.shape == (2, 3, 2)
    found = table.select(vector_codes.encoded(table.embedding, books, settings).alias("c")).select("c.*").collect()
    assert [tuple(r) for r in found] == [("0000", 0), ("0000", 0), ("0202", 0)]
    assert vector_codes.fit(vector_codes.whole_vectors(table.limit(0)), settings).shape[1] == 0
