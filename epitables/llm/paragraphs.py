"""Paragraphs that repeat across documents, exactly or nearly.

Texts are cut at line ends and sentence ends alone, so that a passage is cut alike wherever
it stands.  Every paragraph of some length is signed by MinHash while its document is read,
and only its place, a hash of its shingle set and its band hashes are written.  One count of
all hashes tells which occur twice; a bitmap of those sorts out most paragraphs that repeat
nowhere before any join.  The texts of those alone that agree in a band with a different one
are read again, confirmed by the exact Jaccard similarity of their word shingles, and
clustered by connected components.

A shorter paragraph says too little by itself: it repeats when the run of words that starts
or ends with it does.  Of each cluster the first paragraph is kept; the others can be removed.

Common phrases repeat by chance, so paragraphs can be asked to form a passage of a least
number of words.  Passages start and end anywhere, also inside a paragraph.  So every text is
first sampled at places that its words choose, which are the same wherever a run of words
stands.  Places that follow each other and that other documents have too show how long a
repeated run is.  Only documents with such places are signed and compared by paragraph.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epitables.functions.bitmap import marked
from epitables.llm import minhash
from epitables.llm.frames import broadcast_if_small, free_name, gathered, key_bits, may_be_in, written
from epitables.llm.hashing import NON_BLANK, U64, Words, distinct, mix, shingles, text_chunks

BROADCAST_ROWS = 500_000
# Hashes that one task counts at a time, and how many a paragraph has at most, roughly.
KEYS_PER_PACK = 2_000_000
KEYS_PER_ROW = 12
# Words of a place that stands for a run, places of which one is chosen at least, and bytes
# of text to a chosen one, roughly.  The first two are powers of two.
PLACE_WORDS, PLACES, BYTES_PER_PLACE = 16, 8, 30


@dataclass(frozen=True)
class Settings:
    """Paragraphs are sentences or lines, whichever end first.  Those of `least_words` words
    or more match when the sets of their `shingle_words`-word shingles have a similarity of
    `percent` / 100; shorter ones when the `least_words` words from their start on, or up to
    their end, are the same.  `rows` per band keep chance collisions rare; the number of bands
    follows from `miss`, the greatest chance to overlook a pair exactly at the threshold.
    Repeated paragraphs count only where they and their repeated neighbours have
    `passage_words` words or more in all, or where they lie in a run of so many words that
    other documents have word for word.  Runs up to 14 words shorter may count too.
    Documents that share no 23 words in a row with another one have no passages then."""

    least_words: int = 10
    shingle_words: int = 5
    percent: int = 80
    rows: int = 3
    miss: float = 1e-3
    passage_words: int = 0

    def matching(self) -> minhash.Settings:
        bands = math.ceil(math.log(self.miss) / math.log(1 - (self.percent / 100) ** self.rows))
        return minhash.Settings(self.shingle_words, self.percent, bands, self.rows, batch=bands)


def _pieces(text: Column) -> Column:
    """The text cut into paragraphs, each with the line end or blank that follows it."""
    return F.split(text, r"(?<=\n)|(?<=[.!?]\x20)")


def _cuts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The byte offsets at which the texts in `data` fall into the paragraphs of `_pieces`."""
    lines = np.flatnonzero(data == ord("\n")) + 1
    sentences = np.flatnonzero((data[1:] == ord(" ")) & np.isin(data[:-1], list(b".!?"))) + 2
    return np.unique(np.concatenate([offsets, lines, sentences]))


def _runs(hashes: np.ndarray, starts: np.ndarray, within: np.ndarray, width: int, kind: int) -> pa.Array:
    """A hash of the `width` words from each of `starts` on, NULL where `within` is false.
    Runs of another `kind` have other hashes."""
    starts = np.where(within, starts, 0)
    padded = np.concatenate([hashes, np.zeros(width, dtype=U64)])
    out = np.full(len(starts), kind, dtype=U64)
    for k in range(width):
        out = mix(out * U64(0x9E3779B97F4A7C15) + padded[starts + k])
    return pa.array(out.view(np.int64), mask=~within)


def _signed(docs: DataFrame, settings: Settings, texts: bool = False) -> DataFrame:
    """`doc_id`, `paragraph` (its number in the text, from 0), `id` (a hash of its shingle
    set) and `bands`, or with `texts` its `text`, of every paragraph with enough words.
    Of equal paragraphs read together the first alone lists its bands.

    Without `texts` also the shorter ones, without `bands`: their `id` is a hash of the run of
    words that starts with them, and `ending` one of the run that ends with them.  `nth` counts
    the paragraphs of the text that have words, and `n_words` says how many."""
    matching = settings.matching()
    least = settings.least_words

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, data, offsets in text_chunks(batch.column(1)):
                cuts = _cuts(data, offsets)
                words = Words(data, cuts, NON_BLANK)
                every, starts, ends = words.hashes(), words.bounds[:-1], words.bounds[1:]
                row = np.searchsorted(offsets, cuts[:-1], side="right") - 1
                number = (np.arange(len(row)) - np.searchsorted(cuts, offsets[row])).astype(np.int32)
                place = lambda at: [batch.column(0).take(pa.array(first + row[at])), pa.array(number[at])]
                sizes = ends - starts
                worded = np.cumsum(sizes > 0).astype(np.int32)
                length = lambda at: [pa.array(worded[at]), pa.array(sizes[at].astype(np.int32))]
                enough = np.flatnonzero(sizes >= least)
                bounds = np.concatenate([[0], np.cumsum(sizes[enough])])
                found, bounds = distinct(*shingles(every[np.repeat(sizes >= least, sizes)], bounds, settings.shingle_words))
                hashes, _, _, keys = minhash.sign_sets(found, bounds, matching)
                if texts:
                    last = pa.array([data[cuts[i] : cuts[i + 1]].tobytes() for i in enough], type=pa.binary()).cast(pa.string())
                    yield pa.RecordBatch.from_arrays([*place(enough), pa.array(hashes.view(np.int64)), last], names=["doc_id", "paragraph", "id", "text"])
                    continue
                new = np.zeros(len(enough), dtype=bool)
                new[np.unique(hashes, return_index=True)[1]] = True
                hashes = pa.array(hashes.view(np.int64))
                ends_at = np.concatenate([[0], np.cumsum(new * matching.bands)]).astype(np.int32)
                bands = pa.ListArray.from_arrays(pa.array(ends_at), pa.array(keys[new].view(np.int64).ravel()))
                names = ["doc_id", "paragraph", "id", "ending", "bands", "nth", "n_words"]
                yield pa.RecordBatch.from_arrays([*place(enough), hashes, pa.nulls(len(enough), pa.int64()), bands, *length(enough)], names=names)
                # Runs stay inside their document.
                text_starts, text_ends = (words.bounds[np.searchsorted(cuts, offsets[row + k])] for k in (0, 1))
                opens, closes = starts + least <= text_ends, ends - least >= text_starts
                short = np.flatnonzero((sizes > 0) & (sizes < least) & (opens | closes))
                opening = _runs(every, starts[short], opens[short], least, 1)
                ending = _runs(every, ends[short] - least, closes[short], least, 2)
                yield pa.RecordBatch.from_arrays(
                    [*place(short), pc.coalesce(opening, ending), pc.coalesce(ending, opening), pa.nulls(len(short), bands.type), *length(short)], names=names
                )

    columns = docs.select(F.col("doc_id").cast("long"), "text")
    return columns.mapInArrow(sign, f"doc_id long, paragraph int, id long, {'text string' if texts else 'ending long, bands array<long>, nth int, n_words int'}")


def _repeated_hashes(places: DataFrame) -> DataFrame:
    """`key`: what `key_bits` reads of every hash that occurs twice or more among the ids,
    endings and bands of `places`, with about one in a thousand of the others.

    The hashes are by far the most that is shuffled here.  So each batch sends its own in
    packs, by `pack` of the higher bits and with 32 bits each; those that it holds more than
    once are sent twice, however often they occur.  The number of packs grows with the rows."""
    packs = 1 << (places.count() * KEYS_PER_ROW // KEYS_PER_PACK).bit_length()

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, endings, bands = batch.columns
            other = endings.filter(pc.fill_null(pc.not_equal(ids, endings), False))
            keys = np.concatenate([c.to_numpy(zero_copy_only=False) for c in (ids, other, pc.list_flatten(bands))]).view(U64)
            # Sorted by pack first, then by the 32 bits that are sent.
            found, times = np.unique(keys & U64((packs << 32) - 1), return_counts=True)
            found = np.repeat(found, np.minimum(times, 2))
            pack, starts = np.unique(found >> U64(32), return_index=True)
            low = found.astype(np.uint32)
            sent = [part.tobytes() for part in np.split(low, starts[1:])] if len(pack) else []
            yield pa.RecordBatch.from_arrays([pa.array(pack.astype(np.int32)), pa.array(sent, type=pa.binary())], names=["pack", "hashes"])

    def repeated(pack: pa.Table) -> pa.Table:
        found, times = np.unique(np.frombuffer(b"".join(pack["hashes"].to_pylist()), dtype=np.uint32), return_counts=True)
        return pa.table({"key": found[times > 1].astype(np.int64)})

    return gathered(places.select("id", "ending", "bands").mapInArrow(send, "pack int, hashes binary").groupBy("pack").applyInArrow(repeated, "key long"))


def _candidates(docs: DataFrame, places: DataFrame, repeated: DataFrame, settings: Settings) -> DataFrame:
    """`id` and `text` of the paragraphs that share a band with one of another `id`."""
    members = written(may_be_in(places.select(F.explode("bands").alias("key"), "id"), ["key"], repeated))
    shared = members.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low <> high").select("key")
    found = gathered(members.join(broadcast_if_small(gathered(shared), BROADCAST_ROWS), "key", "left_semi").select("id").distinct())
    wanted = key_bits(found)
    # Each text is read at its first place only, however often it repeats.
    long = may_be_in(places.where("bands is not null").select("id", "doc_id", "paragraph"), ["id"], wanted)
    first = long.join(broadcast_if_small(found, BROADCAST_ROWS), "id", "left_semi")
    first = gathered(first.groupBy("id").agg(F.min(F.struct("doc_id", "paragraph")).alias("at")).select("id", "at.*"))
    texts = may_be_in(_signed(docs, settings, texts=True), ["id"], wanted)
    return texts.join(broadcast_if_small(first, BROADCAST_ROWS), ["id", "doc_id", "paragraph"], "left_semi").select("id", "text")


def _chosen(words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in the texts, and a hash of the PLACE_WORDS words from each on.

    Of every PLACES neighbours the one with the smallest hash is chosen, so equal runs of words
    have equal places.  `text` is the number of each word's text."""
    hashes, step = words, 1
    while step < PLACE_WORDS:
        hashes = mix(hashes[:-step] * U64(0x9E3779B97F4A7C15) + hashes[step:])
        step *= 2
    inside = text[: len(hashes)] == text[PLACE_WORDS - 1 :]
    hashes = np.where(inside, hashes, ~U64(0))
    least = np.concatenate([hashes, np.full(PLACES - 1, ~U64(0))])
    for step in (1, 2, 4):
        least = np.minimum(least[:-step], least[step:])
    least = np.concatenate([np.zeros(PLACES - 1, dtype=U64), least])
    for step in (1, 2, 4):
        least = np.maximum(least[:-step], least[step:])
    at = np.flatnonzero(inside & (hashes == least))
    return at, hashes[at]


def _planes(numbers: np.ndarray) -> bytes:
    """The numbers' first bytes, then their second ones and so on, which compresses well."""
    return numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()


def _from_planes(planes: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(planes, dtype=np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def _repeated_runs(docs: DataFrame) -> DataFrame:
    """Runs of words that other documents have too: `doc_id`, the numbers of the `first` and the
    `last` paragraph that each touches, `n_words`, `cluster` (its smallest hash) and `first_doc_id`.

    A run of PLACE_WORDS + PLACES - 1 words or more is found for sure, less PLACES - 1 words at
    either end at most.  Its places travel in packs, as `_repeated_hashes` sends hashes."""
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    packs = 1 << (size // BYTES_PER_PLACE // KEYS_PER_PACK).bit_length()
    sent = {"hash": np.uint32, "doc_id": np.int64, "at": np.int32, "first": np.int32, "last": np.int32}

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for first, _, data, offsets in text_chunks(batch.column(1)):
                cuts = _cuts(data, offsets)
                words = Words(data, cuts, NON_BLANK)
                if len(words.starts) < PLACE_WORDS:
                    continue
                row = np.searchsorted(offsets, cuts[:-1], side="right") - 1
                paragraph = np.repeat(np.arange(len(row)) - np.searchsorted(cuts, offsets[row]), np.diff(words.bounds))
                row = np.repeat(row, np.diff(words.bounds))
                at, hashes = _chosen(words.hashes(), row)
                pack = (hashes >> U64(32)) & U64(packs - 1)
                order = np.argsort(pack, kind="stable")
                at, hashes, pack = at[order], hashes[order], pack[order]
                start = words.bounds[np.searchsorted(cuts, offsets[row[at]])]
                values = [hashes, ids[first + row[at]], at - start, paragraph[at], paragraph[at + PLACE_WORDS - 1]]
                pack, starts = np.unique(pack, return_index=True)
                parts = [[_planes(part) for part in np.split(v.astype(t), starts[1:])] if len(pack) else [] for v, t in zip(values, sent.values())]
                yield pa.RecordBatch.from_arrays([pa.array(pack.astype(np.int32)), *(pa.array(p, type=pa.binary()) for p in parts)], names=["pack", *sent])

    def shared(pack: pa.Table) -> pa.Table:
        values = {name: np.concatenate([_from_planes(p, t) for p in pack[name].to_pylist()]) for name, t in sent.items()}
        order = np.argsort(values["hash"], kind="stable")
        values = {name: v[order] for name, v in values.items()}
        new = np.concatenate([[True], values["hash"][1:] != values["hash"][:-1]])
        group, starts = np.cumsum(new) - 1, np.flatnonzero(new)
        least, most = np.minimum.reduceat(values["doc_id"], starts), np.maximum.reduceat(values["doc_id"], starts)
        found = (least != most)[group]
        cluster = (np.int64(pack["pack"][0].as_py()) << 32) + values.pop("hash").astype(np.int64)
        return pa.table({name: v[found] for name, v in (values | {"cluster": cluster, "first_doc_id": least[group]}).items()})

    columns = "pack int, " + ", ".join(f"{name} binary" for name in sent)
    places = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(send, columns).groupBy("pack")
    places = places.applyInArrow(shared, "doc_id long, at int, first int, last int, cluster long, first_doc_id long")
    in_order = Window.partitionBy("doc_id").orderBy("at")
    starts = F.coalesce(F.col("at") - F.lag("at").over(in_order) > PLACES, F.lit(True)).cast("int")
    runs = places.withColumn("starts", starts).withColumn("run", F.sum("starts").over(in_order)).groupBy("doc_id", "run")
    n_words = (F.max("at") - F.min("at") + PLACE_WORDS).alias("n_words")
    return gathered(runs.agg(F.min("first").alias("first"), F.max("last").alias("last"), n_words, F.min("cluster").alias("cluster"), F.min("first_doc_id").alias("first_doc_id")).drop("run"))


def _in_passages(found: DataFrame, runs: DataFrame | None, least: int) -> DataFrame:
    """The rows of `found` that follow each other in their document over `least` words, or that
    lie in or beside one of `runs`."""
    in_order = Window.partitionBy("doc_id").orderBy("nth")
    # Neighbours have the same distance between their number and their rank.  Rows that share
    # a doc_id and a paragraph share its words.
    rows = found.withColumn("run", F.col("nth") - F.dense_rank().over(in_order))
    rows = rows.withColumn("n_words", F.col("n_words") / F.count(F.lit(1)).over(Window.partitionBy("doc_id", "nth")))
    total = F.round(F.sum("n_words").over(Window.partitionBy("doc_id", "run")))
    rows = rows.withColumn("total", total)
    if runs is None:
        return rows.where(F.col("total") >= least).drop("run", "total")
    held = runs.groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("held"))
    beside = F.exists("held", lambda run: F.col("paragraph").between(run["first"] - 1, run["last"] + 1))
    return rows.join(held, "doc_id", "left").where((F.col("total") >= least) | beside).drop("run", "total", "held")


def repeated_paragraphs(docs: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Every paragraph that another document has too.

    Returns `doc_id`, `paragraph`, `cluster` (one number for all paragraphs that belong
    together), `first_doc_id` and `removed`: false for the first paragraph of the cluster
    by doc_id and place, true for the others.  A short paragraph is in the cluster of a run
    of words that it starts or ends.  NULL and empty texts have no paragraphs.
    Rows that share a doc_id count as one document; rows without one, which no result
    could name, take no part.

    A passage without any whole paragraph is named by the paragraph that it starts in, which
    isn't removed.
    """
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    # Passages too short for a chosen place are found by their paragraphs alone.
    by_runs = settings.passage_words >= PLACE_WORDS + 2 * (PLACES - 1)
    if by_runs:
        runs = _repeated_runs(docs)
        hashed = docs.withColumn("hash", F.xxhash64(F.col("doc_id").cast("long")))
        docs = may_be_in(hashed, ["hash"], key_bits(gathered(runs.select(F.xxhash64("doc_id").alias("hash")).distinct()))).drop("hash")
        runs = runs.where(F.col("n_words") >= settings.passage_words - 2 * (PLACES - 1))
    places = written(_signed(docs, settings))
    repeated = _repeated_hashes(places)
    repeated = key_bits(repeated)
    texts = written(_candidates(docs, places, repeated, settings))
    near = gathered(minhash.linked_ids(texts, settings.matching()))
    places = marked(marked(places.drop("bands"), ["id", "ending"], repeated, "repeated"), ["id"], key_bits(near.select("id")), "linked")
    # Only paragraphs that may have near-duplicates are moved to them.
    linked = places.where("linked").join(broadcast_if_small(near, BROADCAST_ROWS), "id", "left")
    places = linked.unionByName(places.where("repeated and not linked"), allowMissingColumns=True)
    cluster = F.coalesce("component", "id")
    places = written(places.select("doc_id", "paragraph", "nth", "n_words", cluster.alias("cluster"), F.coalesce("ending", cluster).alias("ending")))
    members = places.select("doc_id", "paragraph", F.explode(F.array_distinct(F.array("cluster", "ending"))).alias("cluster"))
    firsts = members.groupBy("cluster").agg(F.min(F.struct("doc_id", "paragraph")).alias("first"), F.max("doc_id").alias("last_doc_id"))
    firsts = firsts.where("first.doc_id <> last_doc_id").select("cluster", F.col("first.doc_id").alias("first_doc_id"), F.col("first.paragraph").alias("first"))
    firsts = broadcast_if_small(gathered(firsts), BROADCAST_ROWS)
    by_start = firsts.select("cluster", F.struct("first_doc_id", "first", F.lit(1).alias("run"), "cluster").alias("start"))
    by_end = firsts.select(F.col("cluster").alias("ending"), F.struct("first_doc_id", "first", F.lit(2).alias("run"), "cluster").alias("end"))
    columns = ["doc_id", "paragraph", "nth", "n_words"]
    # Of the two runs of a short paragraph, the one found earlier counts; a longer one has one cluster only.
    one, two = places.where("cluster = ending"), places.where("cluster <> ending")
    found = one.join(by_start, "cluster").select(*columns, F.col("start").alias("in"))
    either = two.join(by_start, "cluster", "left").join(by_end, "ending", "left").select(*columns, F.least("start", "end").alias("in"))
    found = found.union(either.where("in is not null"))
    if settings.passage_words:
        found = _in_passages(found, runs if by_runs else None, settings.passage_words)
    removed = (F.col("doc_id") != F.col("in.first_doc_id")) | (F.col("paragraph") != F.col("in.first"))
    found = found.select("doc_id", "paragraph", "in.cluster", "in.first_doc_id", removed.alias("removed"))
    if not by_runs:
        return found
    found = written(found)
    inside = (F.col("doc_id") == F.col("in_doc")) & F.col("paragraph").between(F.col("first") - 1, F.col("last") + 1)
    others = runs.join(found.select(F.col("doc_id").alias("in_doc"), "paragraph"), inside, "left_anti")
    others = others.groupBy("doc_id", F.col("first").alias("paragraph")).agg(F.min("cluster").alias("cluster"), F.min("first_doc_id").alias("first_doc_id"))
    return found.union(others.withColumn("removed", F.lit(False)))


def without_repeats(docs: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """`docs` with the removed paragraphs cut out of `text`; other columns as they were."""
    in_doc, gone = free_name(docs, "in_doc"), free_name(docs, "gone")
    removed = repeated_paragraphs(docs, settings).where("removed").groupBy(F.col("doc_id").alias(in_doc)).agg(F.collect_set("paragraph").alias(gone))
    joined = docs.join(removed, F.col("doc_id") == F.col(in_doc), "left")
    left = F.filter(_pieces(F.col("text")), lambda piece, i: ~F.array_contains(gone, i))
    text = F.when(F.col(gone).isNull(), F.col("text")).otherwise(F.array_join(left, ""))
    return joined.withColumn("text", text).select(*[F.col(f"`{c}`") for c in docs.columns])
