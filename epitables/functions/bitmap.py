"""A broadcast bitmap of keys, which sorts out most rows without one before any shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epitables.session import ensure_checkpoint_dir


def free_name(df: DataFrame, name: str) -> str:
    """`name`, with underscores added until `df` has no such column (in any case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def key_bits(keys: DataFrame) -> DataFrame:
    """A bitmap of the hashes in the one column of `keys`, for `may_be_in`.

    It takes 16 bits or more a key, up to 32 MB in all, so it can always be broadcast.
    `keys` should be cheap to read twice, and its values spread evenly, as hashes are."""
    words = 1 << min(22, max(9, (keys.count() // 4).bit_length()))
    at = F.col(f"`{keys.columns[0]}`")
    word, bit = F.shiftright(at, 6).bitwiseAND(words - 1), at.bitwiseAND(63).cast("int")
    used = keys.select(word.alias("word"), F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("bits"))
    empty = keys.sparkSession.range(words).select(F.col("id").alias("word"), F.lit(0).cast("long").alias("bits"))
    ensure_checkpoint_dir(keys.sparkSession)
    rows = used.union(empty).groupBy("word").agg(F.bit_or("bits").alias("bits"))
    pages = rows.groupBy(F.shiftright("word", 9).alias("page")).agg(F.array_sort(F.collect_list(F.struct("word", "bits"))).alias("rows"))
    return pages.select("page", F.col("rows.bits").alias("bits"), F.lit(words).alias("words")).checkpoint(eager=True)


def marked(rows: DataFrame, columns: list[str], bits: DataFrame, name: str) -> DataFrame:
    """`rows` with the column `name`: false where none of `columns` has a key of `bits`.

    It is true for all others and for some rows without a key, the more the fuller the
    bitmap.  Nothing is shuffled here."""
    words, out, held = bits.first()["words"], rows, F.lit(False)
    for i, column in enumerate(columns):
        page, own = free_name(rows, f"page_{i}"), free_name(rows, f"bits_{i}")
        word = F.shiftright(column, 6).bitwiseAND(words - 1)
        out = out.join(F.broadcast(bits.select(F.col("page").alias(page), F.col("bits").alias(own))), F.shiftright(word, 9) == F.col(page), "left")
        bit = F.getbit(F.get(own, word.bitwiseAND(511).cast("int")), F.col(column).bitwiseAND(63).cast("int"))
        held = held | F.coalesce(bit == 1, F.lit(False))
    return out.select(*[F.col(f"`{c}`") for c in rows.columns], held.alias(name))


def may_be_in(rows: DataFrame, columns: list[str], bits: DataFrame) -> DataFrame:
    """`rows` without most of those that have none of the keys of `bits` in any of `columns`;
    an exact join that follows then moves few rows."""
    held = free_name(rows, "held")
    return marked(rows, columns, bits, held).where(F.col(held)).drop(held)
