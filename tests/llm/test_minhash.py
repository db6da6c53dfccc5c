import random

import numpy as np
import pytest

from epitables.llm import minhash
from epitables.llm.components import connected_components


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def shingle_set(text, width):
    words = lower(text).replace("\t", " ").replace("\n", " ").split(" ")
    words = [w for w in words if w]
    if not words:
        return set()
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))}


def groups_by_hand(links, nodes):
    at = {n: n for n in nodes}

    def root(n):
        while at[n] != n:
            n = at[n]
        return n

    for a, b in links:
        x, y = sorted((root(a), root(b)))
        at[y] = x
    return {n: root(n) for n in nodes}


def near_by_hand(rows, width, percent):
    sets = [(i, shingle_set(t, width)) for i, t in rows]
    links = [(a, b) for k, (a, x) in enumerate(sets) for b, y in sets[:k] if x and y and 100 * len(x & y) >= percent * len(x | y)]
    return groups_by_hand(links, {i for i, _ in rows})


@pytest.mark.parametrize("block", [2_000, 5])
def test_components_equal_all_pairs(spark, block):
    rng = random.Random(block)
    vocabulary = [f"w{i}" for i in range(300)] + ["É", "ß"]
    rows = []
    for _ in range(12):
        words = [rng.choice(vocabulary) for _ in range(rng.choice([4, 60, 200]))]
        # A chain: each text is an edit of the one before, so the ends may not be alike.
        for _ in range(rng.randint(1, 25)):
            rows.append((len(rows) * 7 % 1009, rng.choice([" ", "\n", " \t"]).join(words)))
            for _ in range(rng.choice([0, 1, 2, 3])):
                words[rng.randrange(len(words))] = rng.choice(vocabulary).upper()
    rows += [(2000, None), (2001, ""), (2002, " \n"), (2003, "one"), (2004, "ONE"), (2005, "x " * 30_000), (2006, "x " * 40_000)]
    settings = minhash.Settings(shingle_words=3, percent=85, block=block)
    got = minhash.near_duplicates(spark.createDataFrame(rows, "id long, text string").repartition(5), settings).collect()
    assert {r.id: r.component for r in got} == near_by_hand(rows, 3, 85)
    assert {r.id: r.n_shingles for r in got} == {i: len(shingle_set(t, 3)) for i, t in rows}
    assert len(got) == len(rows)


def test_odd_tables(spark):
    rows = spark.createDataFrame([(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (3, "q")], "id long, text string")
    got = minhash.near_duplicates(rows).collect()
    assert sorted((str(r.id), r.n_shingles, str(r.component)) for r in got) == [("1", 2, "1"), ("1", 2, "1"), ("3", 1, "3"), ("None", 2, "None")]
    assert minhash.near_duplicates(rows.limit(0)).count() == 0


def test_pruning_keeps_pairs_at_the_threshold():
    settings = minhash.Settings(percent=85)
    fewest = minhash.least_matches(settings)
    rng = np.random.default_rng(0)
    matches = (rng.random((20_000, settings.values)) < 0.85).cumsum(axis=1)[:, settings.batch - 1 :: settings.batch]
    assert (matches >= fewest).all(axis=1).mean() > 0.9999
    assert fewest[-1] / settings.values > 0.6


def test_connected_components(spark):
    rng = random.Random(4)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)] + [(1000 + i, 1001 + i) for i in range(60)] + [(2000, 3000 + i) for i in range(90)]
    nodes = {n for a, b in links if a != b for n in (a, b)}
    got = connected_components(spark.createDataFrame([*links, (None, 1)], "x long, y long")).collect()
    assert len(got) == len(nodes)
    assert {r.node: r.component for r in got} == groups_by_hand([x for x in links if x[0] != x[1]], nodes)
