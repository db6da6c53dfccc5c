"""Mix sources to target weights by Pareto order sampling.

Each source is to contribute a given share of the corpus, counted in words.  A source
that must be repeated gives every document its whole number of certain copies; the
remaining fraction is a sample without replacement.  For that sample each document
gets the ranking value

    odds of a random number / odds of its inclusion probability

and the lowest values are taken until the source's words are reached: the sample's
size is fixed, while inclusion stays very nearly proportional to the probabilities.

Only narrow rows (source, size, ranking value) are ever shuffled.  What they yield is
a small plan, one row per source with the highest ranking value taken; each document
then compares its own value with that, wherever its text lies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epitables.llm.frames import broadcast_if_small, kept

WEIGHTS = (5.0, 2.0, 1.0)
MAX_COPIES = 3
# Rows of a source whose running sum one task forms; larger sources take more tasks.
BUCKET_ROWS = 20_000
# Per-source and per-bucket tables up to so many rows are broadcast, larger ones shuffled.
BROADCAST_ROWS = 500_000
_BLANKS = r"[\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words between blanks; 0 for NULL."""
    # A blank at either end makes one empty piece.
    ends = [F.substring(text, at, 1).rlike(_BLANKS).cast("int") for at in (1, -1)]
    return F.when(F.length(text) > 0, F.size(F.split(text, _BLANKS)) - ends[0] - ends[1]).otherwise(0).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """Target words of each source, from one row per source (`source`, `source_size`).

    Sources in code point order, NULL last, take `weights` in turn and share the words
    of all sources by weight.  A target stops at `max_copies` times its source's words;
    the excess goes to the others by weight until none is above its limit.

    Sources reach their limits in the order of limit / weight, so a running sum in that
    order finds the first source that stays below; it sets the words per unit of weight
    of all later ones.  The windows hold one row per source.
    """
    in_turn = Window.orderBy(F.col("source").asc_nulls_last())
    turn = ((F.row_number().over(in_turn) - 1) % len(weights) + 1).cast("int")
    listed = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn))
    listed = listed.withColumn("limit", F.col("source_size") * float(max_copies)).withColumn("level", F.col("limit") / F.col("weight"))
    order = Window.orderBy("level", F.col("source").asc_nulls_last())
    everyone = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    stopped = F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    sharing = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    listed = listed.withColumn("share", (F.sum("source_size").over(everyone) - stopped) / sharing)
    share = F.first(F.when(F.col("share") <= F.col("level"), F.col("share")), ignorenulls=True).over(everyone)
    target = F.least(F.col("limit"), F.coalesce(F.col("weight") * share, F.col("limit")))
    return listed.select("source", "source_size", target.alias("target"))


def _draw(preference: str | None, seed: int) -> Column:
    """Odds of a uniform number hashed from seed, doc_id and text, over the preference."""
    uniform = (F.pmod(F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text")), F.lit(1 << 50)) + 0.5) / float(1 << 50)
    odds = uniform / (1 - uniform)
    return odds / F.coalesce(F.col(preference).cast("double"), F.lit(1.0)) if preference else odds


def _value() -> Column:
    """Ranking value: the draw over the odds of the source's inclusion probability."""
    return F.col("draw") * (1 - F.col("chance")) / F.col("chance")


def _wanted() -> Column:
    """Words of a source that its sample is to have, beside the certain copies."""
    return F.col("target") - F.col("certain") * F.col("source_size")


def _is_long() -> Column:
    """Whether a document has over a hundredth of the words that its source's sample wants."""
    return F.col("size") * 100 > _wanted()


def _join_source(left: DataFrame, right: DataFrame, *keys: str, how: str = "inner") -> DataFrame:
    """Join on `source`, where NULL is a source too, and on `keys`."""
    right = broadcast_if_small(kept(right), BROADCAST_ROWS).withColumnsRenamed({k: f"other_{k}" for k in ("source", *keys)})
    on = F.col("source").eqNullSafe(F.col("other_source"))
    for k in keys:
        on = on & (F.col(k) == F.col(f"other_{k}"))
    return left.join(right, on, how).drop("other_source", *[f"other_{k}" for k in keys])


def mixing_plan(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_copies: int = MAX_COPIES, preference: str | None = None, seed: int = 0) -> DataFrame:
    """One row per source: `source`, `source_size`, `target`, `certain` copies of every
    document, `chance` of one more, `cut` and `long_cut` (highest ranking values of
    short and long documents that get one more) and `extra` (value of one further document, the one whose size best fits the words still
    missing)."""
    rows = kept(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), _draw(preference, seed).alias("draw")))
    sizes = kept(rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_rows")))
    plan = source_targets(sizes.drop("n_rows"), weights, max_copies)
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = plan.withColumn("certain", F.floor(ratio + 1e-9)).withColumn("chance", F.greatest(ratio - F.col("certain"), F.lit(0.0)))
    plan = kept(_join_source(plan, sizes.drop("source_size")))

    # draw / (1 + draw) maps the draws to 0..1 in their order, which cuts a source of any
    # size into buckets; sums of whole buckets and sums inside a bucket give the running sum.
    ranked = _join_source(rows.where(F.col("size") > 0), plan).where(F.col("chance") > 0).withColumn("long", _is_long())
    ranked = ranked.withColumn("bucket", F.floor(F.col("draw") / (1 + F.col("draw")) * F.ceil(F.col("n_rows") / BUCKET_ROWS)).cast("long"))
    totals = kept(ranked.groupBy("source", "long", "bucket").agg(F.sum("size").alias("bucket_size")))
    ahead = Window.partitionBy("source", "long").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("source", "long", "bucket", F.coalesce(F.sum("bucket_size").over(ahead), F.lit(0)).alias("ahead"))
    inside = Window.partitionBy("source", "long", "bucket").orderBy("draw", "doc_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = _join_source(ranked, starts, "long", "bucket").withColumn("reached", F.col("ahead") + F.sum("size").over(inside))
    ranked = kept(ranked.select("source", "size", "long", "reached", _value().alias("value"), "chance", _wanted().alias("wanted")))

    # Long documents first.  They are drawn up to their own share of the words; the one that
    # crosses it comes with the chance of the part below it, or if the short ones can't make
    # up for it.  Then short ones fill what is missing.
    both = totals.groupBy("source").agg(*[F.sum(F.when(F.col("long") == is_long, F.col("bucket_size")).otherwise(0)).alias(name) for name, is_long in (("all_long", True), ("all_short", False))])
    part = (F.pmod(F.xxhash64(F.lit(seed), F.lit("long"), F.col("source")), F.lit(1 << 50)) + 0.5) / float(1 << 50)
    fits = (F.col("reached") - F.col("size") * part <= F.col("chance") * F.col("all_long")) | (F.col("reached") - F.col("size") < F.col("wanted") - F.col("all_short"))
    long = _join_source(ranked.where(F.col("long")), both).where(fits & (F.col("reached") <= F.col("wanted")))
    long = long.groupBy("source").agg(F.max("value").alias("long_cut"), F.sum("size").alias("long_taken"))
    ranked = _join_source(ranked, long, how="left").withColumn("missing", F.col("wanted") - F.coalesce("long_taken", F.lit(0)))
    ranked = ranked.withColumn("drawn", F.when(F.col("long"), F.coalesce(F.col("value") <= F.col("long_cut"), F.lit(False))).otherwise(F.col("reached") <= F.col("missing")))
    ranked = kept(ranked.select("source", "size", "long", "value", "wanted", "drawn"))

    taken = F.when(F.col("drawn"), F.col("size")).otherwise(0)
    highest = [F.max(F.when(F.col("drawn") & (F.col("long") == is_long), F.col("value"))).alias(name) for name, is_long in (("long_cut", True), ("cut", False))]
    cuts = kept(ranked.groupBy("source").agg(*highest, (F.first("wanted") - F.sum(taken)).alias("missing")))
    rest = _join_source(ranked.where(~F.col("drawn")), cuts).withColumn("misfit", F.abs(F.col("missing") - F.col("size")))
    extra = rest.where(F.col("misfit") < F.col("missing")).groupBy("source").agg(F.min(F.struct("misfit", "value"))["value"].alias("extra"))
    plan = _join_source(_join_source(plan.drop("n_rows"), cuts.drop("missing"), how="left"), extra, how="left")
    return kept(plan)


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_copies: int = MAX_COPIES, preference: str | None = None, seed: int = 0) -> DataFrame:
    """How often the mix takes each document.

    Returns one row per row of `docs`: `doc_id`, `source`, `size` (words), `source_size`,
    `target`, `copies`, `taken` (words, copies counted).  `preference` names a column of
    positive inclusion odds relative to the source's other documents (NULL counts as 1).
    Reruns agree.  NULL and wordless texts have size 0 and are never taken.  Rows equal
    in doc_id and text share one ranking value, so they are taken or left together.
    """
    plan = mixing_plan(docs, weights, max_copies, preference, seed)
    rows = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), _draw(preference, seed).alias("draw"))
    return _join_source(rows, plan).select("doc_id", "source", "size", "source_size", "target", _copies().alias("copies")).withColumn(
        "taken", F.col("copies") * F.col("size")
    )


def _copies() -> Column:
    one_more = (F.col("chance") > 0) & ((_value() <= F.when(_is_long(), F.col("long_cut")).otherwise(F.col("cut"))) | (_value() == F.col("extra")))
    return F.when(F.col("size") > 0, F.col("certain") + F.coalesce(one_more, F.lit(False)).cast("long")).otherwise(0).cast("long")


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_copies: int = MAX_COPIES, seed: int = 0) -> DataFrame:
    """The documents of the mix with their columns as they were, each in as many rows as
    the mix takes copies of it."""
    plan = mixing_plan(docs, weights, max_copies, seed=seed)
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("whole"))
    rows = whole.select("whole", F.col("whole.source").alias("source"), F.col("whole.text").alias("text"), F.col("whole.doc_id").alias("doc_id"))
    rows = rows.withColumn("size", word_count(F.col("text"))).withColumn("draw", _draw(None, seed)).drop("text")
    taken = _join_source(rows, plan).withColumn("copies", _copies()).where(F.col("copies") > 0)
    return taken.select("whole", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("whole.*")
