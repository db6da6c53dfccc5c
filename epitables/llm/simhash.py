"""Near-duplicate texts by SimHash fingerprints and covering masks.

1. A text's fingerprint has a bit set where over half of its shingles' hashes have it.
   Texts with equal fingerprints form a class; only the class goes on.
2. Fingerprints are cut by `covering_masks`: two that differ in `radius` bits or fewer are
   equal under one mask at least, whichever bits differ.  So no pair can be missed.
3. Fingerprints that are equal under a mask meet in a bucket and are compared exactly.  A
   bucket writes only the links that join its members, fewer than it has, not all pairs.
4. Connected components of the links are the groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epitables.llm.components import connected_components
from epitables.llm.frames import broadcast_if_small, kept, with_values

BITS = 64
BROADCAST_ROWS = 500_000
# Shingles whose bits are counted at once.
_AT_ONCE = 1 << 16
_LOW_BITS = np.uint64(0x0101010101010101)


@dataclass(frozen=True)
class Settings:
    """Texts are linked when their fingerprints, made of `shingle_words`-word shingles hashed
    with `seed`, differ in at most `radius` bits.  A task compares about twice `block`
    fingerprints of one bucket; larger buckets are cut into pairs of blocks."""

    shingle_words: int = 3
    radius: int = 3
    seed: int = 42
    block: int = 2_000


def covering_masks(radius: int, bits: int = BITS) -> list[int]:
    """2 ** (radius + 1) - 1 masks of about half the bits.  For any `radius` bits, one of the
    masks has none of them.

    Each bit gets a non-zero vector of radius + 1 binary digits, and mask v has the bits
    whose vectors share an odd number of ones with v.  `radius` vectors can't span the whole
    space, so some v is orthogonal to all of them, and its mask leaves their bits out."""
    n = 1 << (radius + 1)
    vectors = [1 + i % (n - 1) for i in range(bits)]
    return [sum(1 << i for i, x in enumerate(vectors) if (x & v).bit_count() % 2) for v in range(1, n)]


def _bit_counts(hashes: np.ndarray) -> np.ndarray:
    """How many of `hashes` have each bit.  Eight bits are summed at once, in the bytes of one
    integer, 255 hashes at a time so that no byte overflows."""
    counts, starts = np.empty(BITS, dtype=np.int64), np.arange(0, len(hashes), 255)
    for k in range(8):
        sums = np.add.reduceat((hashes >> np.uint64(k)) & _LOW_BITS, starts)
        counts[k::8] = sums.astype("<u8").view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return counts


def fingerprint_of(text: bytes, settings: Settings = Settings()) -> int:
    """The fingerprint of a UTF-8 text as a signed 64-bit integer; 0 without words."""
    words = text.lower().split()  # Of bytes: A-Z only, cut at ASCII white space only.
    width = min(settings.shingle_words, len(words))
    if not width:
        return 0
    runs = map(b" ".join, zip(*(words[k:] for k in range(width))))
    hashes = map(xxhash.xxh64_intdigest, runs, repeat(settings.seed))
    n, counts = len(words) - width + 1, np.zeros(BITS, dtype=np.int64)
    for at in range(0, n, _AT_ONCE):
        counts += _bit_counts(np.fromiter(hashes, dtype=np.uint64, count=min(_AT_ONCE, n - at)))
    return int(np.packbits(2 * counts > n, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, settings: Settings = Settings()) -> Column:
    """The fingerprint of a text column as a long; 0 for NULL and for texts without words."""

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint_of(t.as_buffer().to_pybytes() if t.is_valid else b"", settings) for t in texts], type=pa.int64())

    return fingerprints(text)


def _joining_pairs(prints: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Positions of pairs within `radius` bits that join all `prints` that such pairs can join."""
    pairs, left, reached = [], np.arange(len(prints)), []
    while len(left):
        if not reached:
            reached, left = [left[0]], left[1:]
        at = reached.pop()
        near = np.bitwise_count(prints[left] ^ prints[at]) <= radius
        new, left = left[near], left[~near]
        pairs += [(at, other) for other in new]
        reached.extend(new)
    return pairs


def _bucket_links(frames: Iterator[pd.DataFrame], radius: int) -> Iterator[pd.DataFrame]:
    """Links inside the buckets of a partition that is sorted by `bucket`."""

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        bucket, ids, prints = rows["bucket"].to_numpy(), rows["id"].to_numpy(), rows["print"].to_numpy().astype(np.uint64)
        starts = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1]])) if len(rows) else np.empty(0, dtype=int)
        sizes = np.diff(np.append(starts, len(rows)))
        two = starts[sizes == 2]
        two = two[np.bitwise_count(prints[two] ^ prints[two + 1]) <= radius]
        found = [np.column_stack([two, two + 1])]
        for at, size in zip(starts[sizes > 2], sizes[sizes > 2]):
            found.append(np.array(_joining_pairs(prints[at : at + size], radius), dtype=int).reshape(-1, 2) + at)
        pairs = np.concatenate(found)
        return pd.DataFrame({"a": ids[pairs[:, 0]], "b": ids[pairs[:, 1]]})

    rest = None
    for frame in frames:
        rest = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
        # The last bucket may go on in the next frame.
        open_rows = rest["bucket"] == rest["bucket"].iat[-1] if len(rest) else []
        yield links(rest[~open_rows]) if len(rest) else links(rest)
        rest = rest[open_rows] if len(rest) else None
    if rest is not None:
        yield links(rest)


def fingerprint_links(prints: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Links (`a`, `b`) that join all rows of `prints` (`id` and a distinct `print`) whose
    fingerprints are within the radius, directly or over others."""
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in covering_masks(settings.radius)]
    masked = F.array(*[F.xxhash64(F.lit(k), F.col("print").bitwiseAND(F.lit(m))) for k, m in enumerate(signed)])
    rows = prints.select("id", "print", F.explode(masked).alias("key"))
    crowded = kept(rows.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1"))
    rows = rows.join(broadcast_if_small(crowded, BROADCAST_ROWS), "key")
    blocks = F.ceil(F.col("n") / settings.block).cast("int")
    own = F.pmod(F.xxhash64("id"), blocks).cast("int")
    rows = rows.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    # Buckets whose hashes collide are compared together, which costs time but adds no link.
    rows = rows.select(F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("bucket"), "id", "print")
    radius = settings.radius
    return rows.repartition("bucket").sortWithinPartitions("bucket").mapInPandas(lambda frames: _bucket_links(frames, radius), "a long, b long")


def near_duplicates(docs: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Group the rows of `docs` (`doc_id` bigint, `text`) by near-equal fingerprints.

    Returns `doc_id`, `fingerprint` (long) and `component`, the smallest doc_id that the row
    reaches over links, its own included, for every row.  NULL and wordless texts have
    fingerprint 0 and are linked like others.  Repeated rows are linked with each other; rows
    that share a doc_id but not a text may be joined through it.  A row without a doc_id
    gets no component and joins none."""
    signed = kept(docs.select("doc_id", fingerprint(F.col("text"), settings).alias("fingerprint")))
    classes = kept(signed.groupBy("fingerprint").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n_rows")))
    named = classes.where("first is not null").select(F.col("first").alias("id"), F.col("fingerprint").alias("print"))
    groups = connected_components(fingerprint_links(named, settings))
    found = classes.join(groups, F.col("first") == F.col("node"), "left")
    found = found.select("fingerprint", "n_rows", F.coalesce("component", "first").alias("component"))
    joined = with_values(signed, found, "fingerprint")
    return joined.select("doc_id", "fingerprint", F.when(F.col("doc_id").isNotNull(), F.col("component")).alias("component"))
