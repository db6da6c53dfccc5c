"""Audit of how the sources of a language differ in their words.

Each source of a language, and the language as a whole, gives every common term a
probability in billionths, smoothed by one.  Two sources are compared by the squared
difference of their probabilities relative to one of them, summed over all terms; most
terms are missing from most sources, so only terms that both have are met pair by pair, and
all others are counted.

The terms that set a source apart from its language are those with the largest such value.
It rises with the term's count in the source and falls with that in the language.  So every
partition keeps only its skyband: the terms that fewer than `top` others beat in both counts
and come before.  The skybands are merged, and the exact values rank what is left.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epitables.llm.frames import broadcast_if_small, kept
from epitables.llm.hashing import LETTERS, LOWER, U64, Words, mix, text_chunks

GROUP = ["lang", "source"]
BROADCAST_ROWS = 100_000
# Rows that a task collects before it cuts them to the skyband.
_CUT_AT_ONCE = 500_000


@dataclass(frozen=True)
class Settings:
    """Terms in fewer than `least_docs` documents of a language are left out; `top` terms
    are listed for each source."""

    least_docs: int = 3
    top: int = 200


def _cut_out(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The pieces of the UTF-8 bytes `data` as strings, A-Z in lower case."""
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    at = np.repeat(starts - offsets[:-1], ends - starts) + np.arange(offsets[-1])
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(LOWER[data[at]]))


def _counted(docs: DataFrame) -> DataFrame:
    """`lang`, `source`, `term`, `n` (occurrences) and `docs` (documents with it), in several
    rows where several pieces of the table have the term.  Terms are maximal runs of letters
    A-Z, a-z and non-ASCII characters; A-Z counts as a-z."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang, source = (batch.column(k).dictionary_encode() for k in (0, 1))
            group = lang.indices.to_numpy().astype(U64) * U64(len(source.dictionary)) + source.indices.to_numpy().astype(U64)
            for first, end, data, offsets in text_chunks(batch.column(2)):
                words = Words(data, offsets, LETTERS)
                doc = np.repeat(np.arange(first, end), np.diff(words.bounds))
                key = mix(words.hashes() + mix(group + U64(1))[doc])
                order = np.argsort(key, kind="stable")
                key, doc = key[order], doc[order]
                new = np.ones(len(key), dtype=bool)
                new[1:] = key[1:] != key[:-1]
                new_doc = new.copy()
                new_doc[1:] |= doc[1:] != doc[:-1]
                begins = np.flatnonzero(new)
                one = order[begins]
                yield pa.RecordBatch.from_arrays(
                    [
                        *(batch.column(k).take(pa.array(doc[begins])) for k in (0, 1)),
                        _cut_out(data, words.starts[one], words.ends[one]),
                        pa.array(np.diff(np.append(begins, len(key)))),
                        pa.array(np.add.reduceat(new_doc, begins, dtype=np.int64) if len(begins) else begins),
                    ],
                    names=["lang", "source", "term", "n", "docs"],
                )

    return docs.mapInArrow(count, "lang string, source string, term string, n long, docs long")


def skyband(n: np.ndarray, n_lang: np.ndarray, place: np.ndarray, top: int) -> np.ndarray:
    """Indices of the terms that fewer than `top` others dominate.  A term dominates another
    when its count `n` is no lower, `n_lang` no higher and its `place` in the order of terms
    earlier.

    Whoever is dominated by `top` terms is so by `top` terms of the skyband, so in an order
    with dominating terms first, each is compared with the skyband so far only."""
    order = np.lexsort((place, n_lang, -n))
    n, n_lang, place = (np.unique(x[order], return_inverse=True)[1].astype(np.int32) for x in (n, n_lang, place))
    found = np.empty(0, dtype=np.int64)
    for at in range(0, len(order), 256):
        new = np.arange(at, min(at + 256, len(order)))
        # Those found so far have no lower counts `n`; the new ones are compared in that, too.
        beaten = np.count_nonzero((n_lang[found] <= n_lang[new][:, None]) & (place[found] < place[new][:, None]), axis=1)
        beaten += np.count_nonzero((n[new] >= n[new][:, None]) & (n_lang[new] <= n_lang[new][:, None]) & (place[new] < place[new][:, None]), axis=1)
        found = np.concatenate([found, new[beaten < top]])
    return order[found]


def _skybands(terms: DataFrame, top: int) -> DataFrame:
    """The rows of `terms` in their partition's skyband of their group."""

    def cut(rows: pd.DataFrame) -> pd.DataFrame:
        place = np.unique(rows["term"].to_numpy(dtype=object), return_inverse=True)[1]
        n, n_lang = rows["n"].to_numpy(), rows["n_lang"].to_numpy()
        members = rows.groupby(GROUP, sort=False).indices.values()
        return rows.iloc[np.concatenate([m[skyband(n[m], n_lang[m], place[m], top)] for m in members])]

    def cut_all(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, n_new = [], 0
        for frame in frames:
            held.append(frame)
            n_new += len(frame)
            if n_new > _CUT_AT_ONCE:
                held, n_new = [cut(pd.concat(held, ignore_index=True))], 0
        if held and sum(map(len, held)):
            yield cut(pd.concat(held, ignore_index=True))

    return terms.select(*GROUP, "term", "n", "n_lang").mapInPandas(cut_all, "lang string, source string, term string, n long, n_lang long")


def _probability(n: Column, total: Column, n_terms: Column) -> Column:
    """1 + floor(10^9 * (n + 1) / (total + n_terms)), exact for any counts."""
    scaled = F.lit(1_000_000_000).cast("decimal(10,0)") * (n + 1).cast("decimal(20,0)")
    whole = F.call_function("div", scaled, F.greatest(total + n_terms, F.lit(1)).cast("decimal(20,0)"))
    return (whole + 1).cast("long")


def _apart(p: str, q: str) -> str:
    return f"(({p} - {q}) * ({p} - {q}) div {q})"


def _pair_values(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """`lang`, `source`, `item` (another source of the language) and `value`.

    A source's terms all have the probability `p0` but for those it holds.  Terms in neither
    source are counted as one; those of one source by their count in it; those of both bring
    what is missing from these two sums."""
    groups = broadcast_if_small(groups, BROADCAST_ROWS)
    other = groups.select(F.col("lang").alias("same_lang"), F.col("source").alias("item"), F.col("p0").alias("q0"))
    in_lang = F.col("lang") == F.col("same_lang")
    neither = groups.join(other, in_lang).select(*GROUP, "item", F.expr(f"n_terms * {_apart('p0', 'q0')}").alias("value"))

    by_count = terms.groupBy(*GROUP, "n", "p", "p0").agg(F.count(F.lit(1)).alias("m")).join(other, in_lang)
    first = by_count.select(*GROUP, "item", F.expr(f"m * ({_apart('p', 'q0')} - {_apart('p0', 'q0')})").alias("value"))
    second = by_count.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), F.expr(f"m * ({_apart('q0', 'p')} - {_apart('q0', 'p0')})").alias("value"))

    # A term's list has one entry for each source of the language at most.
    lists = terms.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "p", "p0")).alias("a")).where(F.size("a") > 1)
    pairs = lists.select("lang", F.explode("a").alias("a"), F.col("a").alias("b")).select("lang", "a", F.explode("b").alias("b"))
    both = f"{_apart('a.p', 'b.p')} - {_apart('a.p', 'b.p0')} - {_apart('a.p0', 'b.p')} + {_apart('a.p0', 'b.p0')}"
    both = pairs.where("a.source <> b.source").select("lang", F.col("a.source").alias("source"), F.col("b.source").alias("item"), F.expr(both).alias("value"))

    values = neither.union(first).union(second).union(both).where("source <> item")
    return values.groupBy(*GROUP, "item").agg(F.sum("value").alias("value"))


def audit(docs: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Compare the sources of each language of `docs` (`text`, `lang`, `source`).

    Returns `lang`, `source`, `part`, `item`, `value` and `rank` (from 1).  Part 'pair' has
    every other source of the language, the most different first; part 'term' the words that
    set the source apart most from its language.  Equal values rank by `item`.  NULL counts
    as the empty text in all three columns; a source without common terms is compared too.
    Every row of `docs` counts as a document, repeated ones as well."""
    text = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in (*GROUP, "text")]
    counted = _counted(docs.select(*text)).groupBy(*GROUP, "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    of_lang = Window.partitionBy("lang", "term")
    common = counted.withColumn("n_lang", F.sum("n").over(of_lang)).withColumn("docs", F.sum("docs").over(of_lang))
    terms = kept(common.where(F.col("docs") >= settings.least_docs).drop("docs"))

    sizes = terms.groupBy(*GROUP).agg(F.sum("n").alias("total"))
    langs = terms.groupBy("lang", "term").agg(F.first("n_lang").alias("n")).groupBy("lang").agg(F.count(F.lit(1)).alias("n_terms"), F.sum("n").alias("total_lang"))
    groups = docs.select(*text[:2]).distinct().join(sizes, GROUP, "left").join(langs, "lang", "left").na.fill(0)
    groups = kept(groups.withColumn("p0", _probability(F.lit(0), F.col("total"), F.col("n_terms"))))

    known = terms.join(broadcast_if_small(groups, BROADCAST_ROWS), GROUP)
    pairs = _pair_values(known.withColumn("p", _probability(F.col("n"), F.col("total"), F.col("n_terms"))), groups)

    left = _skybands(terms, settings.top).join(broadcast_if_small(groups, BROADCAST_ROWS), GROUP)
    left = left.withColumn("p", _probability(F.col("n"), F.col("total"), F.col("n_terms")))
    left = left.withColumn("q", _probability(F.col("n_lang"), F.col("total_lang"), F.col("n_terms"))).where("p > q")
    apart = left.select(*GROUP, F.col("term").alias("item"), F.expr(_apart("p", "q")).alias("value"))

    rank = F.row_number().over(Window.partitionBy(*GROUP).orderBy(F.desc("value"), "item"))
    ranked = [(part, rows.withColumn("rank", rank)) for part, rows in (("pair", pairs), ("term", apart))]
    ranked[1] = ("term", ranked[1][1].where(F.col("rank") <= settings.top))
    pairs, apart = (rows.select(*GROUP, F.lit(part).alias("part"), "item", "value", "rank") for part, rows in ranked)
    return pairs.union(apart)
