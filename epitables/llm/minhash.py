"""Near-duplicate texts: MinHash banding with sequential Bayesian verification.

1. Every text becomes its set of word shingles and a MinHash signature.  Texts with
   equal sets form a class, and only one text of each class goes on.
2. Signatures are cut into bands; texts that agree in a whole band share a bucket.
3. Every bucket has one hub, the smallest id.  Each text is compared with its likeliest
   hub, then with its smallest one: as many pairs as texts, however large the buckets,
   which join nearly all that belong together.
4. Only buckets that still hold several components are searched further, in place and
   in blocks, and only across components; what they write are links that join some.
5. A pair's signatures are compared a batch at a time.  After each batch the posterior
   of its similarity, given the matches so far, decides whether it can still reach the
   threshold; pairs below the chosen miss probability are dropped.  All others are
   confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epitables.llm.components import connected_components
from epitables.llm.frames import broadcast_if_small, gathered, one_row_each
from epitables.llm.hashing import NON_BLANK, U64, Words, distinct, mix, shingles, text_chunks

BROADCAST_ROWS = 500_000
BROADCAST_BYTES = 16_000_000


@dataclass(frozen=True)
class Settings:
    """Texts are linked when intersection / union of their shingle sets is at least
    `percent` / 100.  A pair exactly at the threshold shares no band with probability
    (1 - s ** rows) ** bands; `miss` is the posterior below which a pair is dropped
    after a batch of `batch` signature values."""

    shingle_words: int = 5
    percent: int = 80
    bands: int = 24
    rows: int = 6
    batch: int = 24
    miss: float = 1e-6
    # Texts that one task compares with each other; larger buckets are cut into blocks.
    block: int = 2_000

    @property
    def values(self) -> int:
        return self.bands * self.rows


def _sets(column: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row of a run, its distinct shingles and each row's bounds among them."""
    for first, _, data, offsets in text_chunks(column):
        words = Words(data, offsets, NON_BLANK)
        yield first, *distinct(*shingles(words.hashes(), words.bounds, width))


def sign_sets(found: np.ndarray, bounds: np.ndarray, settings: Settings) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each of the shingle sets, the rows of those that are not empty, and these
    rows' signatures and band hashes."""
    factors = mix(np.arange(1, settings.values + 1, dtype=U64) * U64(0x9E3779B97F4A7C15)) | U64(1)
    sizes = np.diff(bounds)
    full = np.flatnonzero(sizes)
    low = np.empty((len(full), settings.values), dtype=np.uint32)
    product = np.empty_like(found)
    for k, factor in enumerate(factors if len(full) else ()):
        np.multiply(found, factor, out=product)
        low[:, k] = np.minimum.reduceat(product, bounds[full]) >> U64(32)
    keys = np.tile(np.arange(settings.bands, dtype=U64), (len(full), 1))
    for r in range(settings.rows):
        keys = mix(keys * U64(0x9E3779B97F4A7C15) + low[:, r :: settings.rows])
    total = np.concatenate([[U64(0)], np.cumsum(mix(found + U64(7)))])
    return mix(total[bounds[1:]] - total[bounds[:-1]] + sizes.astype(U64)), full, low, keys


def signatures(texts: DataFrame, settings: Settings) -> DataFrame:
    """`id`, number of shingles, hash of the set, `signature` and `bands` (hashes of the
    signature's bands) of every row of `texts` (`id`, `text`).  Wordless texts have an
    empty signature and no bands."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, found, bounds in _sets(batch.column(1), settings.shingle_words):
                sizes = np.diff(bounds)
                hashes, full, low, keys = sign_sets(found, bounds, settings)
                places = np.zeros(len(sizes) + 1, dtype=np.int32)
                places[full + 1] = settings.bands
                signed = np.full(len(sizes), b"", dtype=object)
                signed[full] = [row.tobytes() for row in low]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, len(sizes)),
                        pa.array(sizes.astype(np.int64)),
                        pa.array(hashes.view(np.int64)),
                        pa.array(signed, type=pa.binary()),
                        pa.ListArray.from_arrays(pa.array(np.cumsum(places, dtype=np.int32)), pa.array(keys.view(np.int64).ravel())),
                    ],
                    names=["id", "n_shingles", "set_hash", "signature", "bands"],
                )

    return texts.mapInArrow(sign, "id long, n_shingles long, set_hash long, signature binary, bands array<long>")


def least_matches(settings: Settings) -> np.ndarray:
    """For each batch, the fewest matches so far with which a pair stays in.

    With every similarity equally likely beforehand, m matches among n values give the
    posterior density s^m (1-s)^(n-m); its share above the threshold is integrated."""
    s = (np.arange(20_000) + 0.5) / 20_000
    above = s >= settings.percent / 100
    out = []
    for n in range(settings.batch, settings.values + 1, settings.batch):
        m = np.arange(n + 1)[:, None]
        log = m * np.log(s) + (n - m) * np.log1p(-s)
        density = np.exp(log - log.max(axis=1, keepdims=True))
        out.append(int(np.argmax(density[:, above].sum(axis=1) / density.sum(axis=1) >= settings.miss)))
    return np.array(out)


def _still_in(a: np.ndarray, b: np.ndarray, fewest: np.ndarray, batch: int) -> np.ndarray:
    """Indices of the pairs (rows of `a` and `b`) that pass every batch."""
    left, matches = np.arange(len(a)), np.zeros(len(a), dtype=np.int32)
    for k, least in enumerate(fewest):
        part = slice(k * batch, (k + 1) * batch)
        matches = matches + (a[left, part] == b[left, part]).sum(axis=1, dtype=np.int32)
        stay = matches >= least
        left, matches = left[stay], matches[stay]
    return left


def _as_rows(binary, values: int) -> np.ndarray:
    return np.frombuffer(b"".join(binary), dtype=np.uint32).reshape(-1, values)


def _both_sides(pairs: DataFrame, values: DataFrame) -> DataFrame:
    """`a`, `b`, and the value (second column of `values`, binary) of each: `va`, `vb`.

    Many pairs share their first id.  The pairs go to where the values lie, and the values
    of the first ids follow if they are few enough to be broadcast."""
    name = values.columns[1]
    pairs = broadcast_if_small(gathered(pairs.select("a", "b").distinct()), BROADCAST_ROWS)
    hubs = gathered(pairs.select(F.col("a").alias("id")).distinct())
    first = values.join(broadcast_if_small(hubs, BROADCAST_ROWS), "id", "left_semi").withColumnsRenamed({"id": "a", name: "va"})
    size = first.agg(F.coalesce(F.sum(F.octet_length("va") + 64), F.lit(0))).first()[0]
    second = values.withColumnsRenamed({"id": "b", name: "vb"}).join(pairs, "b")
    return second.join(F.broadcast(first) if size <= BROADCAST_BYTES else first, "a").select("a", "b", "va", "vb")


def _hopeful(pairs: DataFrame, signed: DataFrame, settings: Settings) -> DataFrame:
    """The pairs (`a`, `b`) whose signatures leave the threshold within reach."""
    fewest = least_matches(settings)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                a, b = (_as_rows(batch.column(k).to_pylist(), settings.values) for k in (2, 3))
                yield batch.select(["a", "b"]).take(pa.array(_still_in(a, b, fewest, settings.batch)))

    return _both_sides(pairs, signed.select("id", "signature")).mapInArrow(compare, "a long, b long")


def _shingle_sets(texts: DataFrame, wanted: DataFrame, settings: Settings) -> DataFrame:
    """`id` and `shingles` (sorted hashes as bytes) of the texts whose ids are `wanted`."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, found, bounds in _sets(batch.column(1), settings.shingle_words):
                sets = [found[bounds[i] : bounds[i + 1]].tobytes() for i in range(len(bounds) - 1)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(sets)), pa.array(sets, type=pa.binary())], names=["id", "shingles"])

    wanted = broadcast_if_small(gathered(wanted.select("id").distinct()), BROADCAST_ROWS)
    sets = texts.join(wanted, "id", "left_semi").select("id", "text").mapInArrow(collect, "id long, shingles binary")
    sets = gathered(sets).withColumn("same", F.xxhash64("shingles"))
    return one_row_each(sets, ["id", "same"], BROADCAST_ROWS).drop("same")


def _confirmed(pairs: DataFrame, texts: DataFrame, settings: Settings) -> DataFrame:
    """The pairs (`a`, `b`) that are linked by their full shingle sets."""
    pairs = gathered(pairs.select("a", "b").distinct())
    sets = _shingle_sets(texts, pairs.select(F.explode(F.array("a", "b")).alias("id")), settings)

    @F.arrow_udf("boolean")
    def linked(a: pa.Array, b: pa.Array) -> pa.Array:
        out = []
        for x, y in zip(a, b):
            x, y = np.frombuffer(x.as_buffer(), dtype=U64), np.frombuffer(y.as_buffer(), dtype=U64)
            both = np.sort(np.concatenate([x, y]), kind="stable")
            common = int((both[1:] == both[:-1]).sum())
            out.append(100 * common >= settings.percent * (len(both) - common))
        return pa.array(out, type=pa.bool_())

    return _both_sides(pairs, sets).where(linked("va", "vb")).select("a", "b")


def _inside(buckets: DataFrame, signed: DataFrame, texts: DataFrame, settings: Settings) -> DataFrame:
    """Links inside buckets (`band`, `key`, `id`, `component`, `n`) between components.

    A bucket of more than a block of texts is cut into blocks, and each pair of blocks is
    compared in a task of its own.  The first pass finds the texts that have a hopeful
    partner at all; only their shingle sets travel.  The second confirms pairs and joins
    components as it goes, so a group writes fewer links than it has texts, even where
    all its pairs are close to the threshold."""
    fewest = least_matches(settings)
    blocks = F.ceil(F.col("n") / settings.block).cast("int")
    own = F.pmod(F.xxhash64("id"), blocks).cast("int")
    rows = buckets.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    rows = rows.select("band", "key", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"), "own", "id", "component")
    signature = signed.select("id", "signature")

    def partners(group: pd.DataFrame, components: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        sig = _as_rows(group["signature"], settings.values)
        own, band = group["own"].to_numpy(), group["band"].iat[0]
        two_blocks = group["x"].iat[0] != group["y"].iat[0]
        for i in range(len(sig) - 1):
            others = np.flatnonzero(components[i + 1 :] != components[i]) + i + 1
            if two_blocks:
                others = others[own[others] != own[i]]
            others = others[_still_in(np.broadcast_to(sig[i], (len(others), settings.values)), sig[others], fewest, settings.batch)]
            if len(others):
                # Texts that meet in several buckets are compared in that of their first band.
                same = (sig[others] == sig[i]).reshape(len(others), settings.bands, settings.rows).all(axis=2)
                others = others[same.argmax(axis=1) == band]
            if len(others):
                yield i, others

    def hopeful(group: pd.DataFrame) -> pd.DataFrame:
        found = np.zeros(len(group), dtype=bool)
        for i, others in partners(group, group["component"].to_numpy()):
            found[i] = True
            found[others] = True
        return group.loc[found, ["band", "key", "x", "y", "own", "id", "component"]]

    def confirm(group: pd.DataFrame) -> pd.DataFrame:
        ids, components = group["id"].to_numpy(), group["component"].to_numpy().copy()
        sets = [np.frombuffer(s, dtype=U64) for s in group["shingles"]]
        sizes = np.array([len(s) for s in sets])
        links = []
        for i, others in partners(group, components):
            joined = np.concatenate([sets[j] for j in others])
            at = np.minimum(np.searchsorted(sets[i], joined), sizes[i] - 1)
            common = np.add.reduceat((sets[i][at] == joined).astype(np.int64), np.cumsum(sizes[others]) - sizes[others])
            for j in others[100 * common >= settings.percent * (sizes[i] + sizes[others] - common)]:
                if components[i] != components[j]:
                    links.append((ids[i], ids[j]))
                    components[components == components[j]] = components[i]
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    groups, columns = ["key", "band", "x", "y"], "band int, key long, x int, y int, own int, id long, component long"
    rows = broadcast_if_small(gathered(rows), BROADCAST_ROWS)
    left = gathered(signature.join(rows, "id").groupBy(*groups).applyInPandas(hopeful, columns))
    sets = _shingle_sets(texts, left, settings)
    left = broadcast_if_small(left, BROADCAST_ROWS)
    flagged = broadcast_if_small(gathered(left.select("id").distinct()), BROADCAST_ROWS)
    whole = sets.join(signature.join(flagged, "id", "left_semi"), "id")
    return whole.join(left, "id").groupBy(*groups).applyInPandas(confirm, "a long, b long")


def _linked(texts: DataFrame, settings: Settings) -> tuple[DataFrame, DataFrame]:
    """Signatures of all texts, and `node`, `component` of those with links."""
    signed = gathered(signatures(texts, settings))
    full = signed.where("n_shingles > 0 and id is not null")
    classes = full.groupBy("set_hash", "n_shingles").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("members"))
    repeated = broadcast_if_small(gathered(classes.where("members > 1")), BROADCAST_ROWS)
    copies = full.select("set_hash", "n_shingles", "id").join(repeated, ["set_hash", "n_shingles"]).select(F.col("first").alias("a"), F.col("id").alias("b"), "set_hash")
    copies = gathered(copies.where("a <> b").distinct())
    # One text of each class; the others are linked to it already.
    others = broadcast_if_small(copies.select(F.col("b").alias("id"), "set_hash"), BROADCAST_ROWS)
    single = one_row_each(full.join(others, ["id", "set_hash"], "left_anti"), ["id", "set_hash"], BROADCAST_ROWS)

    members = single.select(F.posexplode("bands").alias("band", "key"), "id")
    hubs = members.groupBy("key").agg(F.min("id").alias("hub"), F.count(F.lit(1)).alias("n")).where("n > 1")
    members = gathered(members.join(broadcast_if_small(gathered(hubs), BROADCAST_ROWS), "key"))

    def with_component(rows: DataFrame, column: str, name: str) -> DataFrame:
        known = grouped.withColumnsRenamed({"node": f"{name}_node", "component": f"{name}_found"})
        joined = rows.join(known, F.col(column) == F.col(f"{name}_node"), "left")
        return joined.withColumn(name, F.coalesce(f"{name}_found", column)).drop(f"{name}_node", f"{name}_found")

    # A text of a large group meets a hub in every band.  One pair each joins nearly all:
    # first that with the most common bands, then that with the smallest hub.
    stars = members.where("id <> hub").groupBy(F.col("hub").alias("a"), F.col("id").alias("b"))
    open_pairs, links = gathered(stars.agg(F.count(F.lit(1)).alias("shared"), F.min("n").alias("n"))), None
    for rank in (F.struct("shared", -F.col("a")), -F.col("a")):
        best = gathered(open_pairs.groupBy("b").agg(F.max_by("a", rank).alias("a")))
        found = _confirmed(_hopeful(best, single, settings), texts, settings)
        links = gathered(found if links is None else links.union(found))
        grouped = gathered(connected_components(links))
        grouped = broadcast_if_small(grouped, BROADCAST_ROWS)
        open_pairs = with_component(with_component(open_pairs.join(best, ["a", "b"], "left_anti"), "a", "ca"), "b", "cb")
        open_pairs = gathered(open_pairs.where("ca <> cb").select("a", "b", "shared", "n"))

    # Buckets of two hold one pair, which is written; larger ones are searched in place.
    pairs = _confirmed(_hopeful(open_pairs.where("n = 2"), single, settings), texts, settings)
    placed = gathered(with_component(members.where("n > 2"), "id", "component"))
    mixed = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high").select("key")
    placed = placed.join(broadcast_if_small(gathered(mixed), BROADCAST_ROWS), "key")
    more = pairs.union(_inside(placed, single, texts, settings))
    return signed, connected_components(links.union(more).union(copies.select("a", "b")))


def near_duplicates(texts: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Group the rows of `texts` (`id` bigint, `text`) into near-duplicates.

    Returns `id`, `n_shingles` and `component` (the smallest id that the row reaches over
    links, its own included) for every row.  Texts without words, NULL too, link with
    nothing.  Rows that share an id count as one text that has the links of all of them.
    A row whose id is NULL stays alone, with a NULL component.
    """
    signed, component = _linked(texts.select("id", "text"), settings)
    component = component.withColumnRenamed("node", "id")
    return signed.select("id", "n_shingles").join(component, "id", "left").select("id", "n_shingles", F.coalesce("component", "id").alias("component"))


def linked_ids(texts: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """`id` and `component` of the rows of `texts` that have near-duplicates under other ids."""
    return _linked(texts.select("id", "text"), settings)[1].withColumnRenamed("node", "id")


def first_of_each_group(docs: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """`docs` without near-duplicates: the rows with the smallest doc_id of each group.

    Rows without a doc_id stay.  Of rows that repeat the kept doc_id one stays."""
    found = near_duplicates(docs.select(F.col("doc_id").alias("id"), "text"), settings)
    gone = broadcast_if_small(gathered(found.where("component <> id").select("id").distinct()), BROADCAST_ROWS)
    left = docs.join(gone, docs["doc_id"] == gone["id"], "left_anti")
    with_id, without = left.where("doc_id is not null"), left.where("doc_id is null")
    return one_row_each(with_id, ["doc_id"], BROADCAST_ROWS).unionByName(without)
