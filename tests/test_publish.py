"""Versioned publication refuses an existing version and never touches it."""

import os
import tempfile
from concurrent.futures import ThreadPoolExecutor
from threading import Barrier

from epitables.sources.bundle import publish


def test_refused_version_keeps_first_publication(spark):
    root = tempfile.mkdtemp(prefix="published-")

    def writer(rows):
        def write(folder):
            spark.createDataFrame(rows, "entity int, n long").write.parquet(os.path.join(folder, "counts"))
        return write

    assert publish(spark, root, "9.1", writer([(990, 10), (170, None)])) == "published"
    assert publish(spark, root, "9.1", writer([(990, 99)])) == "refused"
    assert publish(spark, root, "9.2", writer([(990, 12)])) == "published"
    stored = sorted(tuple(r) for r in spark.read.parquet(os.path.join(root, "v9.1", "counts")).collect())
    assert stored == [(170, None), (990, 10)]
    assert sorted(tuple(r) for r in spark.read.parquet(os.path.join(root, "v9.2", "counts")).collect()) == [(990, 12)]


def test_publishers_at_the_same_moment(spark):
    """Both have written their release before either may go on; exactly one is stored."""
    root, together = tempfile.mkdtemp(prefix="published-"), Barrier(4)

    def publisher(n):
        def write(folder):
            spark.createDataFrame([(n,)], "n int").write.parquet(os.path.join(folder, "counts"))
            together.wait(timeout=300)

        return publish(spark, root, "9.3", write)

    with ThreadPoolExecutor(4) as pool:
        found = list(pool.map(publisher, range(4)))
    assert sorted(found) == ["published", "refused", "refused", "refused"]
    assert [r.n for r in spark.read.parquet(os.path.join(root, "v9.3", "counts")).collect()] == [found.index("published")]
