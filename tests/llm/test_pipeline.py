import os
from collections import Counter

import corpus_pipeline


def test_stages_leave_clean_documents(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    out = corpus_pipeline.run(spark, sf001)
    assert out.columns == [*docs.columns, "shard", "slot"]
    rows = out.select("doc_id", "shard").collect()
    assert max(Counter(r.doc_id for r in rows).values()) <= 3
    sizes = Counter(r.shard for r in rows)
    assert max(sizes.values()) - min(sizes.values()) <= 1
    assert out.join(docs, docs.columns, "left_anti").isEmpty()
    # Half of the documents at least are neither toxic nor copies and have a place in the mix.
    assert len({r.doc_id for r in rows}) > docs.count() / 2
