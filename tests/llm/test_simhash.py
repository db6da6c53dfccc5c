import itertools
import random

import pytest
import xxhash

from epitables.llm import simhash


def brute_fingerprint(text):
    """Bit by bit, from the definition."""
    words = (text or "").translate({c: c + 32 for c in range(65, 91)})
    for blank in "\t\n\x0b\x0c\r":
        words = words.replace(blank, " ")
    words = [w for w in words.split(" ") if w]
    runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << i for i in range(64) if 2 * sum(h >> i & 1 for h in hashes) > len(hashes))


def brute_components(prints):
    """Smallest id reachable over all pairs that differ in three bits or fewer."""
    found = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a, b in itertools.combinations(prints, 2):
            if (prints[a] ^ prints[b]).bit_count() <= 3 and found[a] != found[b]:
                found[a] = found[b] = min(found[a], found[b])
                changed = True
    return found


@pytest.mark.parametrize("radius", [1, 2, 3])
def test_some_mask_leaves_out_any_bits_within_the_radius(radius):
    masks = simhash.covering_masks(radius, 20)
    for bits in itertools.combinations(range(20), radius):
        assert any(not any(m >> b & 1 for b in bits) for m in masks)


def test_groups_equal_all_pairs(spark, documents):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)] + ["Été", "ÉTÉ", "ABC d", " x"]
    rows = []
    for base in range(12):
        text = [rng.choice(words) for _ in range(300)]
        for _ in range(8):
            copy = list(text)
            copy[rng.randrange(300)] = rng.choice(words)
            rows.append(" ".join(copy))
    rows += [None, "", " \t\n", "one", "ONE", "one two", "one\u000b two", rows[0].upper(), rows[0].replace(" ", "\r\n"), "a b c " * 70_000]
    ids = rng.sample(range(1, 1000), len(rows))
    docs = documents(list(zip(ids, rows)))
    got = {r.doc_id: r for r in simhash.near_duplicates(docs, simhash.Settings(block=5)).collect()}
    prints = {i: brute_fingerprint(t) for i, t in zip(ids, rows)}
    assert {i: r.fingerprint % 2**64 for i, r in got.items()} == prints
    want = brute_components(prints)
    assert {i: r.component for i, r in got.items()} == want
    assert 12 < len(set(want.values())) < len(rows) - 20


def test_single_bits_apart(spark):
    """Chains of fingerprints three bits apart are one group, four bits apart are not."""
    chain = [0, 0b111, 0b111111, 1 << 63 | 0b111111 | 3 << 40]
    apart = [0xFFFF << 20, 0xFFF << 20]
    prints = [p - (1 << 64) if p >> 63 else p for p in chain + apart]
    links = simhash.fingerprint_links(spark.createDataFrame(list(enumerate(prints)), "id long, print long"))
    assert {frozenset(r) for r in links.collect()} == {frozenset(p) for p in [(0, 1), (1, 2), (2, 3)]}


def test_odd_rows(spark, documents):
    rows = [(7, "same text here"), (7, "same text here"), (None, "same text here"), (None, "alone"), (9, None)]
    got = simhash.near_duplicates(documents(rows)).select("doc_id", "component").collect()
    assert sorted(map(tuple, got), key=str) == sorted([(7, 7), (7, 7), (None, None), (None, None), (9, 9)], key=str)
    assert simhash.near_duplicates(documents([])).count() == 0


def test_a_heavy_group_is_joined_without_a_shuffle(spark):
    from epitables.llm.frames import with_values

    rows = spark.createDataFrame([(i, None if i % 5 == 0 else i % 3) for i in range(40)], "id long, k int")
    values = rows.groupBy("k").agg({"id": "min", "*": "count"}).withColumnsRenamed({"count(1)": "n_rows", "min(id)": "low"})
    got = {(r.id, r.k, r.low) for r in with_values(rows, values, "k", heavy_rows=10).collect()}
    low = {None: 0, 0: 3, 1: 1, 2: 2}
    assert got == {(i, k, low[k]) for i in range(40) for k in [None if i % 5 == 0 else i % 3]}
