from collections import Counter

from epitables.llm import sharding


def test_shards_match_the_mixture(documents, monkeypatch):
    monkeypatch.setattr(sharding, "BUCKET_ROWS", 37)
    rows = [(i, "x", "big" if i % 3 else "small") for i in range(1000)] + [(2000, None, None), (5, "x", "big"), (5, "x", "big")]
    docs = documents(rows).withColumnRenamed("lang", "shard").withColumnRenamed("n_chars", "kept")
    dealt = sharding.sharded(docs, 7)
    assert dealt.columns == [*docs.columns, "shard_", "slot"]
    got = dealt.collect()
    assert Counter((r.doc_id, r.source) for r in got) == Counter((r[0], r[2]) for r in rows)
    slots = {}
    for r in got:
        slots.setdefault(r.shard_, []).append(r.slot)
    assert sorted(slots) == list(range(7))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    for source in ("big", "small"):
        counts = Counter(r.shard_ for r in got if r.source == source)
        assert max(counts.values()) - min(counts.values()) <= 2
    again = {(r.doc_id, r.shard_, r.slot) for r in sharding.sharded(docs.repartition(3), 7).collect()}
    assert again == {(r.doc_id, r.shard_, r.slot) for r in got}


def test_few_rows(documents):
    assert sharding.sharded(documents([]), 4).count() == 0
    assert sorted(r.slot for r in sharding.sharded(documents([(None, None), (1, "a")]), 4).collect()) == [0, 0]


def test_sources_of_one_document_are_spread(documents):
    rows = [(i, "x", f"s{i}") for i in range(2000)] + [(5000 + i, "x", "big") for i in range(2000)]
    rare = Counter(r.shard for r in sharding.sharded(documents(rows), 16).collect() if r.source != "big")
    assert len(rare) == 16 and min(rare.values()) > 80 and max(rare.values()) < 170
