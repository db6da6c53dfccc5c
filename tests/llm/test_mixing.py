import random

import pytest
from pyspark.sql import functions as F

from epitables.llm import mixing


def targets_by_hand(sizes, weights, most):
    """Hand out the words again and again until no source is above its limit."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, free, left = {}, set(order), float(sum(sizes.values()))
    while free:
        share = left / sum(weight[s] for s in free)
        over = {s for s in free if weight[s] * share > most * sizes[s]}
        if not over:
            target |= {s: weight[s] * share for s in free}
            break
        target |= {s: float(most * sizes[s]) for s in over}
        free -= over
        left -= sum(most * sizes[s] for s in over)
    return target


def test_targets(spark):
    rng = random.Random(1)
    for n in (1, 4, 9):
        sizes = {(None if i == 2 else f"s{i}é"): rng.choice([0, 10, 1000, 50_000]) + rng.randint(0, 9) for i in range(n)}
        frame = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
        got = {r.source: r.target for r in mixing.source_targets(frame).collect()}
        assert got == pytest.approx(targets_by_hand(sizes, mixing.WEIGHTS, 3), rel=1e-9)


def test_mix_meets_targets(documents):
    rng = random.Random(2)
    rows = [(i, " ".join(["x"] * rng.randint(1, 60)), rng.choice(["a", "a", "a", "a", "b", "c", "d"])) for i in range(900)]
    rows += [(1000, None, "a"), (1001, "", "b"), (1002, "one  two\tthree\n", None), (5, "again", "a")]
    docs = documents(rows)
    got = mixing.mix(docs).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: r.size for r in got}[1002] == 3
    by_source = {}
    for r in got:
        assert r.taken == r.copies * r["size"] and 0 <= r.copies <= 3
        by_source.setdefault(r.source, [r.target, 0])[1] += r.taken
    for source, (target, taken) in by_source.items():
        assert abs(taken - target) <= (3 if source else target), (source, target, taken)
    assert sorted(got, key=str) == sorted(mixing.mix(docs.repartition(5)).collect(), key=str)


def test_copies_are_certain_then_sampled(documents):
    rows = [(i, "x", "a") for i in range(10)] + [(100 + i, "x", "b") for i in range(90)]
    got = mixing.mix(documents(rows), weights=(1.0, 3.0)).collect()
    assert {r.copies for r in got if r.source == "a"} == {2, 3}
    assert sum(r.copies for r in got if r.source == "a") == 25


def test_preferred_documents_come_more_often(documents):
    docs = documents([(i, "x", "a" if i < 400 else "b") for i in range(1200)])
    docs = docs.withColumn("wanted", F.when(F.col("doc_id") % 2 == 0, 9.0))
    got = mixing.mix(docs, weights=(1.0, 1.0), preference="wanted").collect()
    taken = lambda even: sum(r.copies for r in got if r.source == "b" and (r.doc_id % 2 == 0) is even)
    assert taken(True) > 1.2 * taken(False)


def test_mixed_documents(documents):
    docs = documents([(i, "x y", "ab"[i % 2]) for i in range(40)]).withColumnRenamed("lang", "copies")
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == sum(r.copies for r in mixing.mix(docs).collect())
    assert mixing.mix(documents([])).count() == 0 and mixing.mixed_documents(documents([])).count() == 0


def test_one_long_document_does_not_spoil_the_target(documents):
    """A document with 44% of the words of a source that gives half of them."""
    rows = [(i, "x " * (1 + i % 20), "a") for i in range(400)] + [(1000, "x " * 3300, "a")] + [(2000 + i, "x " * 20, "b") for i in range(19)]
    docs, came = documents(rows), set()
    for seed in range(8):
        got = [r for r in mixing.mix(docs, weights=(1.0, 8.0), seed=seed).collect() if r.source == "a"]
        assert got[0].target < got[0].source_size
        assert sum(r.taken for r in got) == pytest.approx(got[0].target, rel=0.02)
        came |= {r.copies for r in got if r.doc_id == 1000}
    assert came <= {0, 1}
