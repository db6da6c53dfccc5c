"""Benchmark decontamination: find test-set passages inside training documents.

A benchmark item is cut into windows of ten consecutive normalised words (a shorter
item is one window).  Every occurrence of a window in a document is found; nothing
is sampled.  To avoid hashing every document window, the scan tests anchors: each
ten-word window holds five-word runs at six consecutive positions, so one of them
starts at a multiple of six.  Only those document runs are looked up in the hash set
of all five-word runs of the benchmark; windows around hits are then compared word
by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epitables.llm.frames import broadcast_if_small, free_name, kept, lower_ascii

WINDOW_WORDS = 10
# A hash set of up to so many rows (16 bytes each) is broadcast; a larger one is joined by shuffle.
BROADCAST_ROWS = 2_000_000

# What stands between words, in lower-cased text and in any text.
_GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"
_ANY_GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"


def _words(text: Column, gap: str = _GAP) -> Column:
    # `split` reads the text once; `regexp_extract_all` and `regexp_count` copy it for every match.
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"{gap}+"), "")


def _lower(text: Column) -> Column:
    """Lower case that is the same for a word alone and inside a text: that of the capital
    sigma would depend on the letters around it."""
    return F.lower(F.replace(text, F.lit("Σ"), F.lit("σ")))


def _run(words: Column, at: Column, length: Column | int, most: int) -> Column:
    """The `length` (at most `most`) words from position `at`.

    Built word by word: `slice` copies the whole array for every run."""
    return F.array_compact(F.array(*[F.when(F.lit(k) < length, F.get(words, at - 1 + k)) for k in range(most)]))


def _grams(words: Column, size: int, step: int, length: int) -> Column:
    """`length`, position and hash of the runs of `size` words that start at 1, 1 + step, ..."""
    last = F.size(words) - size + 1
    starts = F.when(last >= 1, F.sequence(F.lit(1), last, F.lit(step))).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.struct(F.lit(length).alias("length"), i.alias("at"), F.xxhash64(*[F.get(words, i - 1 + k) for k in range(size)]).alias("gram")))


def _anchor(length: int) -> tuple[int, int]:
    """Words of an anchor for windows of `length` words, and the step that meets each window."""
    size = (length + 1) // 2
    return size, length - size + 1


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Distinct windows (`length`, `run`) of the items, with the ids of their items."""
    items = benchmark.select("item_id", _words(lower_ascii(F.col("text"))).alias("words"))
    items = items.where(F.size("words") > 0).withColumn("length", F.least(F.size("words"), F.lit(window)))
    starts = F.sequence(F.lit(1), F.size("words") - F.col("length") + 1)
    runs = items.select("item_id", "length", F.explode(F.transform(starts, lambda i: _run(F.col("words"), i, F.col("length"), window))).alias("run"))
    return runs.groupBy("length", "run").agg(F.collect_set("item_id").alias("items"))


def window_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Occurrences of benchmark windows, one row per contaminated document.

    Returns `doc_id`, `text_hash` (of the text, so that rows sharing a doc_id keep
    apart), `hits` (array of first word and length, by position) and `items` (ids of
    the items whose windows occur).  NULL and wordless texts have no hits; a repeated
    row counts once.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    windows = kept(benchmark_windows(benchmark, window))
    lengths = sorted(r.length for r in windows.select("length").distinct().collect())
    if not lengths:
        return docs.select(
            "doc_id", "text_hash",
            F.array().cast("array<struct<at:int,length:int>>").alias("hits"),
            F.array().cast(windows.schema["items"].dataType).alias("items"),
        ).where(F.lit(False))

    # `_lower` changes letters beyond A-Z too: it can only add candidates, which the
    # comparison below drops, and is much cheaper than translating A-Z alone.
    words = docs.select("doc_id", "text_hash", _words(_lower(F.col("text"))).alias("words"))
    found, wanted = [], []
    for n in lengths:
        size, step = _anchor(n)
        found.append(_grams(F.col("words"), size, step, n))
        own = windows.where(F.col("length") == n).select(F.transform("run", _lower).alias("run"))
        wanted.append(own.select(F.lit(n).alias("length"), F.explode(_grams(F.col("run"), size, 1, n)["gram"]).alias("gram")))
    anchors = wanted[0]
    for more in wanted[1:]:
        anchors = anchors.unionByName(more)
    anchors = broadcast_if_small(kept(anchors.distinct()), BROADCAST_ROWS)
    scanned = words.select("doc_id", "text_hash", F.explode(F.concat(*found)).alias("a")).select("doc_id", "text_hash", "a.*")
    near = scanned.join(anchors, ["length", "gram"]).groupBy("doc_id", "text_hash").agg(
        F.collect_set(F.struct("length", "at")).alias("near")
    )
    near = broadcast_if_small(kept(near), BROADCAST_ROWS // 10)

    same = F.col("d.doc_id").eqNullSafe(F.col("n.doc_id")) & (F.col("d.text_hash") == F.col("n.text_hash"))
    suspects = docs.alias("d").join(near.alias("n"), same).select("d.doc_id", "d.text_hash", _words(lower_ascii(F.col("text"))).alias("words"), "near")

    def around(a: Column) -> Column:
        # The windows that hold the anchor `a`: an anchor of half the window's words
        # starts at most `length - size` words into it.
        back = a["length"] - F.ceil(a["length"] / 2).cast("int")
        first = F.greatest(F.lit(1), a["at"] - back)
        last = F.least(a["at"], F.size("words") - a["length"] + 1)
        return F.when(last >= first, F.transform(F.sequence(first, F.greatest(first, last)), lambda i: F.struct(i.alias("at"), a["length"].alias("length")))).otherwise(
            F.array().cast("array<struct<at:int,length:int>>")
        )

    tried = suspects.select("doc_id", "text_hash", "words", F.explode(F.array_distinct(F.flatten(F.transform("near", around)))).alias("w"))
    tried = tried.select("doc_id", "text_hash", F.col("w.at").alias("at"), F.col("w.length").alias("length"), _run(F.col("words"), F.col("w.at"), F.col("w.length"), window).alias("run"))
    hits = tried.join(broadcast_if_small(windows, BROADCAST_ROWS // 10), ["length", "run"])
    return hits.groupBy("doc_id", "text_hash").agg(
        F.array_sort(F.collect_set(F.struct("at", "length"))).alias("hits"),
        F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"),
    )


def _covered(hits: Column) -> Column:
    """Number of words inside the union of the (sorted) hits."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))

    def add(state: Column, hit: Column) -> Column:
        end = F.greatest(state["end"], hit["at"] + hit["length"] - 1)
        fresh = end - F.greatest(state["end"], hit["at"] - 1)
        return F.struct(end.alias("end"), (state["n"] + F.greatest(fresh, F.lit(0))).alias("n"))

    return F.aggregate(hits, start, add, lambda state: state["n"])


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Every document with its words, hit words and the benchmark items found in it.

    Returns `doc_id`, `n_words`, `n_hit`, `n_items`, `items` (sorted as text),
    `contaminated`; one row per input row, repeated rows included.
    """
    hits = window_hits(docs, benchmark, window)
    hits = hits.select("doc_id", "text_hash", _covered(F.col("hits")).alias("n_hit"), "items")
    counted = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.size(_words(F.col("text"), _ANY_GAP)).alias("n_words"))
    same = F.col("d.doc_id").eqNullSafe(F.col("h.doc_id")) & (F.col("d.text_hash") == F.col("h.text_hash"))
    items = F.array_sort(F.transform(F.coalesce("items", F.array().cast(hits.schema["items"].dataType)), lambda i: i.cast("string")))
    return counted.alias("d").join(hits.alias("h"), same, "left").select(
        "d.doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        items.alias("items"),
        (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"),
    )


def clean_documents(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """The documents without any benchmark window, all columns as they were."""
    mark = free_name(docs, "text_hash")
    hits = kept(window_hits(docs, benchmark, window).select(F.col("doc_id").alias("hit_id"), F.col("text_hash").alias("hit_hash")))
    marked = docs.withColumn(mark, F.xxhash64("text"))
    same = marked["doc_id"].eqNullSafe(hits["hit_id"]) & (marked[mark] == hits["hit_hash"])
    return marked.join(broadcast_if_small(hits, BROADCAST_ROWS), same, "left_anti").drop(mark)


def without_spans(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """All documents, with the words inside benchmark windows (and what follows each up
    to the next word) cut out of `text`; clean texts stay as they are."""
    mark, spans = free_name(docs, "text_hash"), free_name(docs, "hit_spans")
    hits = window_hits(docs, benchmark, window).select(F.col("doc_id").alias("hit_id"), F.col("text_hash").alias("hit_hash"), F.col("hits").alias(spans))
    marked = docs.withColumn(mark, F.xxhash64("text"))
    same = marked["doc_id"].eqNullSafe(hits["hit_id"]) & (marked[mark] == hits["hit_hash"])
    # Each piece is a word with what follows it; text before the first word is one more.
    pieces = F.split("text", f"(?<={_ANY_GAP})(?!{_ANY_GAP})")
    before = F.col("text").rlike(f"^{_ANY_GAP}").cast("int")
    left = F.filter(pieces, lambda p, i: ~F.exists(spans, lambda h: (i + 1 - before >= h["at"]) & (i + 1 - before < h["at"] + h["length"])))
    text = F.when(F.col(spans).isNull(), F.col("text")).otherwise(F.array_join(left, ""))
    return marked.join(hits, same, "left").withColumn("text", text).select(*[F.col(f"`{c}`") for c in docs.columns])
