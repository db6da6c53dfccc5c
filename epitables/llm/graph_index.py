"""Approximate nearest neighbours by inner product, on robust-pruned directed graphs.

Vectors are dealt into shards of bounded size by a hash of their id.  One task builds
each shard's graph: a greedy search for every vector proposes neighbours, and pruning
keeps a proposal only when no kept neighbour is much closer to it than the vector
itself, which leaves short and long edges.  Queries walk every shard's graph with a
beam, and the exact inner products of what they find decide.

Inner products become distances by one more coordinate, sqrt(longest^2 - length^2): with
it all vectors are equally long, so the nearest one has the largest product.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epitables.llm.frames import kept


@dataclass(frozen=True)
class Settings:
    """`degree` edges per vector, chosen among `beam` candidates; a proposal is dropped when
    a kept neighbour is `relax` times closer to it.  `search_beam` vectors are held while a
    query walks the graph.  Shards have about `shard_rows` vectors at most, and there are
    `least_shards` at least; one task answers `query_rows` queries on one shard."""

    degree: int = 24
    beam: int = 48
    relax: float = 1.2
    search_beam: int = 96
    shard_rows: int = 50_000
    least_shards: int = 8
    query_rows: int = 10_000
    expand: int = 4
    at_once: int = 256


def _nearest(graph: np.ndarray, points: np.ndarray, queries: np.ndarray, entry: int, beam: int, expand: int) -> tuple[np.ndarray, np.ndarray]:
    """Walk the graph for a batch of queries: ids (-1 where there are fewer) and squared
    distances of the `beam` nearest points met, nearest first."""
    n, rows = len(queries), np.arange(len(queries))[:, None]
    seen = np.zeros((n, len(points) + 1), dtype=bool)
    seen[:, -1] = True
    seen[:, entry] = True
    length = (points**2).sum(axis=1)
    ids = np.full((n, beam), -1, dtype=np.int64)
    far = np.full((n, beam), np.inf, dtype=np.float32)
    ids[:, 0] = entry
    far[:, 0] = length[entry] - 2 * queries @ points[entry]
    unread = np.zeros((n, beam), dtype=bool)
    unread[:, 0] = True
    while unread.any():
        # The few nearest points of each beam whose edges have not been followed.
        first = np.argsort(~unread, axis=1, kind="stable")[:, :expand]
        chosen = np.where(unread[rows, first], ids[rows, first], -1)
        unread[rows, first] = False
        found = np.where(chosen[:, :, None] >= 0, graph[chosen], -1).reshape(n, -1)
        found.sort(axis=1)
        fresh = ~seen[rows, found]
        fresh[:, 1:] &= found[:, 1:] != found[:, :-1]
        seen[rows, found] = True
        away = np.where(fresh, length[found] - 2 * np.einsum("qd,qkd->qk", queries, points[found]), np.inf)
        ids, far = np.concatenate([ids, np.where(fresh, found, -1)], axis=1), np.concatenate([far, away], axis=1)
        unread = np.concatenate([unread, fresh], axis=1)
        order = np.argsort(far, axis=1, kind="stable")[:, :beam]
        ids, far, unread = ids[rows, order], far[rows, order], unread[rows, order]
    return ids, far


def _prune(points: np.ndarray, own: np.ndarray, candidates: np.ndarray, settings: Settings) -> np.ndarray:
    """Choose the edges of the points `own` among their candidate ids (-1: none)."""
    candidates = np.sort(np.where(candidates == own[:, None], -1, candidates), axis=1)
    candidates[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = -1
    away = np.where(candidates >= 0, ((points[candidates] - points[own][:, None]) ** 2).sum(axis=2), np.inf)
    order = np.argsort(away, axis=1, kind="stable")
    rows = np.arange(len(own))[:, None]
    candidates, away = candidates[rows, order], away[rows, order]
    vectors = points[candidates]
    length = (vectors**2).sum(axis=2)
    between = length[:, :, None] + length[:, None, :] - 2 * np.matmul(vectors, vectors.transpose(0, 2, 1))
    alive = candidates >= 0
    edges = np.full((len(own), settings.degree), -1, dtype=np.int64)
    for k in range(settings.degree):
        best = alive.argmax(axis=1)
        some = alive[rows[:, 0], best]
        if not some.any():
            break
        edges[some, k] = candidates[rows[:, 0], best][some]
        alive &= settings.relax**2 * between[rows[:, 0], best] > away
        alive[rows[:, 0], best] = False
    return edges


def build_graph(points: np.ndarray, settings: Settings, seed: int = 0) -> tuple[np.ndarray, int]:
    """Edges of every point (-1 where there are fewer) and the point where searches begin."""
    n, rng = len(points), np.random.default_rng(seed)
    graph = rng.integers(0, n, (n, settings.degree))
    entry = int(((points - points.mean(axis=0)) ** 2).sum(axis=1).argmin())
    for _ in range(2):
        order = rng.permutation(n)
        for at in range(0, n, settings.at_once):
            own = order[at : at + settings.at_once]
            met, _ = _nearest(graph, points, points[own], entry, settings.beam, settings.expand)
            graph[own] = _prune(points, own, np.concatenate([met, graph[own]], axis=1), settings)
            # Edges back; a point with too many is pruned again.
            source, target = np.repeat(own, settings.degree), graph[own].ravel()
            source, target = source[target >= 0], target[target >= 0]
            order_back = np.argsort(target, kind="stable")
            source, target = source[order_back], target[order_back]
            points_to, starts, counts = np.unique(target, return_index=True, return_counts=True)
            back = np.full((len(points_to), counts.max(initial=0)), -1, dtype=np.int64)
            back[np.repeat(np.arange(len(points_to)), counts), np.arange(len(target)) - np.repeat(starts, counts)] = source
            for part in range(0, len(points_to), settings.at_once):
                some = slice(part, part + settings.at_once)
                graph[points_to[some]] = _prune(points, points_to[some], np.concatenate([graph[points_to[some]], back[some]], axis=1), settings)
    return graph, entry


def _bytes(array: np.ndarray, kind: str) -> bytes:
    return np.ascontiguousarray(array, dtype=kind).tobytes()


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Rows (`vec_id`, `embedding`) whose vector is neither NULL nor zero nor holds NULL or
    non-finite components, of the most common dimension."""

    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    rows = vectors.select("vec_id", "embedding").where(F.forall("embedding", finite) & F.exists("embedding", lambda x: x != 0))
    common = rows.groupBy(F.size("embedding").alias("d")).count().orderBy(F.desc("count"), "d").first()
    return rows.where(F.size("embedding") == (common.d if common else 0))


def build_index(vectors: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """One row per shard: ids, vectors and graph.  Every usable vector is in one shard;
    equal vectors of a shard share one point of its graph."""
    rows = usable_vectors(vectors)
    shards = max(settings.least_shards, -(-rows.count() // settings.shard_rows))

    def build(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("vec_id")
        ids = group["vec_id"].to_numpy()
        values, which = np.unique(np.stack(group["embedding"]).astype(np.float32), axis=0, return_inverse=True)
        square = (values.astype(np.float64) ** 2).sum(axis=1)
        points = np.column_stack([values, np.sqrt(square.max() - square)]).astype(np.float32)
        graph, entry = build_graph(points, settings)
        return pd.DataFrame(
            {
                "shard": [group["shard"].iat[0]], "entry": [entry], "ids": [_bytes(ids, "<i8")], "point": [_bytes(which.ravel(), "<i4")],
                "points": [_bytes(points, "<f4")], "graph": [_bytes(graph, "<i4")],
            }
        )

    dealt = rows.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"))
    return dealt.groupBy("shard").applyInPandas(build, "shard int, entry int, ids binary, point binary, points binary, graph binary")


def search(index: DataFrame, queries: DataFrame, k: int, settings: Settings = Settings()) -> DataFrame:
    """The `k` nearest indexed vectors of every query (`vec_id`, `embedding`), itself excluded.

    Returns `query_id`, `rank` from 1, `vec_id` and `score`, the inner product in double
    precision; equal scores rank by vec_id.  Queries that are not usable vectors get no
    rows.  Repeated ids are answered once."""
    index = kept(index)
    queries = usable_vectors(queries).dropDuplicates(["vec_id"])
    blocks = max(1, -(-queries.count() // settings.query_rows))
    packed = queries.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block")).agg(
        F.collect_list(F.struct("vec_id", "embedding")).alias("queries")
    )
    shards = [r.shard for r in index.select("shard").collect()]
    packed = packed.withColumn("shard", F.explode(F.array(*[F.lit(s) for s in shards]).cast("array<int>")))

    def answer(group: pd.DataFrame) -> pd.DataFrame:
        row = group.iloc[0]
        asked = row["queries"]
        query_ids = np.array([q["vec_id"] for q in asked])
        wanted = np.array([q["embedding"] for q in asked], dtype=np.float32)
        ids, point = np.frombuffer(row["ids"], "<i8"), np.frombuffer(row["point"], "<i4")
        points = np.frombuffer(row["points"], "<f4").reshape(-1, wanted.shape[1] + 1)
        graph = np.frombuffer(row["graph"], "<i4").reshape(len(points), -1)
        by_point = np.argsort(point, kind="stable")
        first = np.searchsorted(point[by_point], np.arange(len(points) + 1))
        exact = points[:, :-1].astype(np.float64)
        found = []
        for at in range(0, len(wanted), settings.at_once):
            part = wanted[at : at + settings.at_once]
            met, _ = _nearest(graph, points, np.column_stack([part, np.zeros(len(part), np.float32)]), int(row["entry"]), max(settings.search_beam, 2 * k), settings.expand)
            for q, near in enumerate(met):
                near = near[near >= 0]
                score = (exact[near] * part[q].astype(np.float64)).sum(axis=1)
                # A point's ids are in order; more than k + 1 of them can't all be needed.
                members = [by_point[first[p] : min(first[p + 1], first[p] + k + 1)] for p in near]
                vec = ids[np.concatenate(members)]
                score = np.repeat(score, [len(m) for m in members])
                other = vec != query_ids[at + q]
                best = np.lexsort((vec[other], -score[other]))[:k]
                found.append((np.full(len(best), query_ids[at + q]), vec[other][best], score[other][best]))
        return pd.DataFrame({"query_id": np.concatenate([f[0] for f in found]), "vec_id": np.concatenate([f[1] for f in found]), "score": np.concatenate([f[2] for f in found])})

    near = packed.join(index, "shard").groupBy("shard", "block").applyInPandas(answer, "query_id long, vec_id long, score double")
    best = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return near.withColumn("rank", best).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
