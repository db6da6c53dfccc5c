"""Short codes for vectors: equal parts, each named by its nearest codebook entry.

Components become whole numbers, so all sums are exact and every run gives the same codes.
Codebooks start from the vectors with the smallest ids.  In every round each task adds up
the parts that are nearest to each entry, and only these sums, a table of fixed size, leave
the tasks.

The nearest entries are found on a lexicographic trie of a block's distinct parts: parts
that begin alike share the distances summed over their common first dimensions.  A leaf
takes the nearest entry and adds its part once, times the number of vectors that have it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Leaves of the trie that are visited together; each holds a distance to every entry.
_LEAVES = 4_096
# Larger whole numbers count as this one: their squared distances would not fit into a long.
_LARGEST = 1 << 26


@dataclass(frozen=True)
class Settings:
    """`parts` codebooks of `entries` entries, improved in `rounds` rounds.  Component x
    counts as the whole number floor(scale * x)."""

    parts: int = 16
    entries: int = 64
    rounds: int = 2
    scale: int = 256


def whole_vectors(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """Rows whose vector is neither NULL nor empty nor holds NULL or non-finite components,
    and has the most common length of these."""

    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    size = F.size(column)
    rows = vectors.where(F.forall(column, finite) & (size > 0))
    common = rows.groupBy(size.alias("d")).count().orderBy(F.desc("count"), "d").first()
    return rows.where(size == (common.d if common else 0))


def _parts(column: pa.Array, settings: Settings) -> np.ndarray:
    """Whole numbers of a column of equally long vectors: part, row, component.  The last
    part is filled up with zeros."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    whole = np.clip(np.floor(flat * settings.scale), -_LARGEST, _LARGEST).astype(np.int64)
    whole = whole.reshape(len(column), len(whole) // max(1, len(column)))
    width = -(-whole.shape[1] // settings.parts)
    whole = np.pad(whole, ((0, 0), (0, width * settings.parts - whole.shape[1])))
    return whole.reshape(len(whole), settings.parts, width).transpose(1, 0, 2)


def _leaves(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The trie of `rows` in depth-first order: its leaves (distinct rows), the depth at which
    each leaves the path of the one before, and the leaf of every row."""
    order = np.lexsort(rows.T[::-1])
    ordered = rows[order]
    differs = np.ones((len(rows), rows.shape[1]), dtype=bool)
    differs[1:] = ordered[1:] != ordered[:-1]
    new = differs.any(axis=1)
    leaf = np.empty(len(rows), dtype=np.int64)
    leaf[order] = np.cumsum(new) - 1
    return ordered[new], differs[new].argmax(axis=1), leaf


def nearest_entries(rows: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct `rows`, the nearest entry of `book` for each (the first of equals), its
    squared distance, and the position of every row among the distinct ones."""
    leaves, depth, leaf = _leaves(rows)
    best, away = np.empty(len(leaves), dtype=np.int64), np.empty(len(leaves), dtype=np.int64)
    for at in range(0, len(leaves), _LEAVES):
        part = slice(at, at + _LEAVES)
        above, summed = np.zeros(len(leaves[part]), dtype=np.int64), np.zeros((1, len(book)), dtype=np.int64)
        for d in range(rows.shape[1]):
            # A node begins where a leaf leaves the path at this depth or above it.  It adds
            # one dimension to the distances of the node over it.
            begins = depth[part] <= d
            begins[0] = True
            first = np.flatnonzero(begins)
            summed = summed[above[first]] + (leaves[part][first, d, None] - book[:, d]) ** 2
            above = np.cumsum(begins) - 1
        best[part] = summed.argmin(axis=1)
        away[part] = summed.min(axis=1)
    return leaves, best, away, leaf


def _first_books(vectors: DataFrame, settings: Settings) -> np.ndarray:
    first = vectors.select("vec_id", "embedding").orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(settings.entries)
    return _parts(pa.array([r.embedding for r in first.collect()], type=pa.list_(pa.float64())), settings)


def _improved(vectors: DataFrame, books: np.ndarray, settings: Settings) -> np.ndarray:
    """Every entry replaced by the mean, rounded down, of the parts nearest to it."""
    n_parts, n_entries, width = books.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_parts, n_entries, width + 1), dtype=np.int64)
        for batch in batches:
            if not len(batch):
                continue
            for part, rows in enumerate(_parts(batch.column(0), settings)):
                leaves, best, _, leaf = nearest_entries(rows, books[part])
                copies = np.bincount(leaf)
                np.add.at(sums[part], best, np.column_stack([leaves, np.ones_like(copies)]) * copies[:, None])
        place = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(sums.ravel()[place])], names=["place", "total"])

    totals = vectors.select("embedding").mapInArrow(add_up, "place long, total long").groupBy("place").agg(F.sum("total").alias("total"))
    sums = np.zeros((n_parts, n_entries, width + 1), dtype=np.int64)
    for row in totals.collect():  # One number per entry and component, however many vectors.
        sums.reshape(-1)[row.place] = row.total
    counts = sums[:, :, -1:]
    return np.where(counts > 0, sums[:, :, :-1] // np.maximum(counts, 1), books)


def fit(vectors: DataFrame, settings: Settings = Settings()) -> np.ndarray:
    """Codebooks (part, entry, component) fitted on all of `vectors` (`vec_id`, `embedding`),
    which `whole_vectors` must have let through.  With fewer vectors than entries, each is an
    entry; without any there are none."""
    books = _first_books(vectors, settings)
    if books.shape[1]:
        for _ in range(settings.rounds):
            books = _improved(vectors, books, settings)
    return books


def encoded(embedding: Column, books: np.ndarray, settings: Settings = Settings()) -> Column:
    """A struct of `code`, the entry of each part as two hexadecimal digits, and `error`, the
    squared distances between the vector's whole numbers and its entries, summed."""

    @F.arrow_udf("struct<code: string, error: long>")
    def encode(column: pa.Array) -> pa.Array:
        codes, errors = np.empty((len(column), len(books)), dtype=np.uint8), np.zeros(len(column), dtype=np.int64)
        if len(column):
            for part, rows in enumerate(_parts(column, settings)):
                _, best, away, leaf = nearest_entries(rows, books[part])
                codes[:, part] = best[leaf]
                errors += away[leaf]
        return pa.StructArray.from_arrays([pa.array([row.tobytes().hex() for row in codes], type=pa.string()), pa.array(errors)], ["code", "error"])

    return encode(embedding)
