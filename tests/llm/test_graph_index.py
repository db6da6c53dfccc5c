import numpy as np

from epitables.llm import graph_index


def nearest_by_hand(rows, query, k):
    good = [(i, np.array(v, dtype=np.float32).astype(float)) for i, v in rows if v and len(v) > 1 and None not in v and np.isfinite(v).all() and any(v)]
    mine = dict(good)[query]
    return sorted(((-float(v @ mine), i) for i, v in good if i != query))[:k]


def test_recall_on_clusters_of_unequal_length(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(15, 24))
    vectors = centres[rng.integers(0, 15, 3000)] + 0.6 * rng.normal(size=(3000, 24))
    vectors *= rng.uniform(0.5, 2, (3000, 1))
    vectors[100:900] = vectors[100]
    rows = [(i, [float(x) for x in v.astype(np.float32)]) for i, v in enumerate(vectors)]
    rows += [(5000, None), (5001, [0.0] * 24), (5002, [None] + [1.0] * 23), (5003, [float("nan")] * 24), (5004, [float("inf")] * 24), (5005, [1.0]), (5020, None)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = graph_index.search(graph_index.build_index(frame), frame.where("vec_id % 20 = 0"), 20).collect()
    found = {}
    for r in sorted(got, key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append((-r.score, r.vec_id))
    assert sorted(found) == list(range(0, 3000, 20))
    hits = 0
    for query, near in found.items():
        want = nearest_by_hand(rows, query, 20)
        assert near == sorted(near) and len(near) == 20
        hits += len({i for _, i in near} & {i for _, i in want})
        assert all(abs(dict((i, s) for s, i in near).get(i, s) - s) < 1e-9 for s, i in want)
    assert hits / (20 * len(found)) >= 0.95


def test_few_vectors(spark):
    rows = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [2.0, 1.0])], "vec_id long, embedding array<float>")
    got = graph_index.search(graph_index.build_index(rows), rows.where("vec_id = 0"), 20).collect()
    assert [(r.rank, r.vec_id, r.score) for r in sorted(got, key=lambda r: r.rank)] == [(1, 2, 2.0), (2, 1, 1.0)]
    assert graph_index.search(graph_index.build_index(rows.limit(0)), rows.limit(0), 20).count() == 0
