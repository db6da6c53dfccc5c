"""Personal data in texts: direct identifiers by pattern, revealing terms by information.

E-mail addresses, IP addresses, payment cards and phone numbers are found by pattern.
Removing them can leave words that give the person away all the same: a name or a nickname
that stands beside the same address wherever it occurs.  For every identifier that recurs,
the corpus tells how much a nearby term reveals of it:

    disclosure = PMI(identifier; term) / information(identifier)

which is 1 when the term occurs only with the identifier and 0 when it is independent of
it.  Terms above a threshold are marked wherever they stand in the texts that hold the
identifier.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epitables.llm.frames import broadcast_if_small, free_name, kept
from epitables.llm.hashing import ALPHANUMERIC, U64, Words, text_chunks

KINDS = ("email", "ip", "card", "phone")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_DIGITS = re.compile(r"[0-9]+")
_IP = re.compile(r"([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_FILTER_BITS = 22
BROADCAST_ROWS = 500_000


@dataclass(frozen=True)
class Settings:
    """Terms up to `reach` characters from an identifier are considered once they stand
    beside it in `least_contexts` different surroundings (copies of a passage count once);
    those whose disclosure is at least `threshold` are marked."""

    reach: int = 60
    least_contexts: int = 3
    threshold: float = 0.9


def _luhn(digits: str) -> bool:
    total = 0
    for k, c in enumerate(reversed(digits)):
        d = int(c) * (1 + k % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    # Every match surrounds an "@", so only its neighbourhood is read.
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(done, at + 1))


def identifiers(text: str) -> dict[str, list[tuple[int, int]]]:
    """Spans (code points, end exclusive) of each kind, leftmost and not overlapping."""
    out: dict[str, list[tuple[int, int]]] = {kind: [] for kind in KINDS}
    out["email"] = list(_emails(text))
    ip_end = card_end = 0
    for run in _DIGITS.finditer(text):
        # A match of either kind starts with a whole run of digits.
        start = run.start()
        if start >= ip_end and (m := _IP.match(text, start)):
            ip_end = m.end()
            if all(len(p := part.lstrip("0")) <= 3 and int(p or 0) <= 255 for part in m.groups()):
                out["ip"].append(m.span())
        if start >= card_end and (m := _CARD.match(text, start)):
            card_end = m.end()
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and _luhn(digits):
                out["card"].append(m.span())
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 8 <= sum(c.isdigit() for c in m[0]) <= 15:
                out["phone"].append(m.span())
    return out


def _apart_from(spans: Iterable[tuple[int, int]]) -> Callable[[re.Match], bool]:
    """Whether a match overlaps none of `spans`, by a search among their union."""
    starts, ends = [], []
    for a, b in sorted(spans):
        if ends and a < ends[-1]:
            ends[-1] = max(ends[-1], b)
        else:
            starts.append(a)
            ends.append(b)

    def apart(m: re.Match) -> bool:
        at = bisect_right(ends, m.start())
        return at == len(ends) or starts[at] >= m.end()

    return apart


def term_hashes(terms: list[str]) -> np.ndarray:
    """The hash that the corpus count uses for each term, A-Z as a-z."""
    parts = [Words(data, offsets, ALPHANUMERIC).hashes() for _, _, data, offsets in text_chunks(pa.array(terms, type=pa.string()))]
    return np.concatenate(parts) if parts else np.empty(0, dtype=U64)


_FOUND = "doc_id long, text_hash long, found array<struct<kind:string,start:int,end:int>>, held array<long>, near array<struct<identifier:long,context:long,term:long>>"


def _scan(docs: DataFrame, settings: Settings) -> DataFrame:
    """Identifiers of every text, their hashes (`held`), and the terms near each."""

    def one(text: str) -> tuple[list[dict], list[int], list[dict]]:
        spans = [(kind, a, b) for kind, list_ in identifiers(text).items() for a, b in list_]
        apart = _apart_from((a, b) for _, a, b in spans)
        held = term_hashes(["x" + re.sub(r"[^A-Za-z0-9]", "x", text[a:b]) for _, a, b in spans]).view(np.int64).tolist()
        groups = []
        for who, (_, a, b) in zip(held, spans):
            left, right = max(0, a - settings.reach), b + settings.reach
            around = filter(apart, _TERM.finditer(text, left, right))
            # Words cut by the edges of the window are left out.
            around = [m[0] for m in around if (m.start() > left or not left) and (m.end() < right or right >= len(text))]
            if around:
                groups.append((who, around))
        contexts = term_hashes(["x".join(around) for _, around in groups]).view(np.int64).tolist()
        near = [{"identifier": who, "context": where} for (who, around), where in zip(groups, contexts) for _ in around]
        terms = [term for _, around in groups for term in around]
        for row, term in zip(near, term_hashes(terms).view(np.int64)):
            row["term"] = int(term)
        return [{"kind": k, "start": a, "end": b} for k, a, b in spans], held, near

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        term = pa.list_(pa.struct([("identifier", pa.int64()), ("context", pa.int64()), ("term", pa.int64())]))
        for batch in batches:
            rows = [one(t.as_py() or "") for t in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([r[0] for r in rows], type=span), pa.array([r[1] for r in rows], type=pa.list_(pa.int64())), pa.array([r[2] for r in rows], type=term)],
                names=["doc_id", "text_hash", "found", "held", "near"],
            )

    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(scan, _FOUND)


def _documents_with(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """In how many documents each of `terms` (`term`) occurs, over the whole corpus.

    A bitmap of fixed size, made from the terms' hashes, spares nearly all other words;
    what passes it by chance falls out in the join."""
    size = 1 << _FILTER_BITS
    bits = np.zeros(size, dtype=bool)
    bits[[r[0] for r in terms.select(F.pmod("term", F.lit(size)).cast("int")).distinct().collect()]] = True
    packed = np.packbits(bits)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.unpackbits(packed).astype(bool)
        for batch in batches:
            for _, _, data, offsets in text_chunks(batch.column(0)):
                words = Words(data, offsets, ALPHANUMERIC)
                hashes = words.hashes()
                at = np.flatnonzero(wanted[hashes & U64(size - 1)])
                row = np.searchsorted(words.bounds, at, side="right")
                order = np.lexsort((row, hashes[at]))
                found, row = hashes[at][order], row[order]
                new = np.ones(len(found), dtype=bool)
                new[1:] = (found[1:] != found[:-1]) | (row[1:] != row[:-1])
                term, n = np.unique(found[new], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(term.view(np.int64)), pa.array(n)], names=["term", "n"])

    counted = docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n_term"))
    return counted.join(terms, "term", "left_semi")


def disclosing_terms(docs: DataFrame, scanned: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Pairs (`identifier`, `term`) above the threshold, with their `disclosure`."""
    near = scanned.select("doc_id", "text_hash", F.explode("near").alias("n")).select("doc_id", "text_hash", "n.identifier", "n.context", "n.term")
    pairs = near.groupBy("identifier", "term").agg(
        F.count_distinct("context").alias("contexts"), F.count_distinct("doc_id", "text_hash").alias("n_both")
    ).where(F.col("contexts") >= settings.least_contexts)
    pairs = kept(pairs)
    holders = near.groupBy("identifier").agg(F.count_distinct("doc_id", "text_hash").alias("n_identifier"))
    terms = kept(pairs.select("term").distinct())
    if terms.isEmpty():
        return pairs.select("identifier", "term", F.lit(0.0).alias("disclosure"))
    total = float(docs.count())
    joined = pairs.join(holders, "identifier").join(_documents_with(docs, terms), "term")
    reveals = F.log(F.lit(total) * F.col("n_both") / (F.col("n_identifier") * F.greatest("n_term", "n_both")))
    joined = joined.withColumn("disclosure", reveals / F.log((F.lit(total) + 1) / F.col("n_identifier")))
    return joined.where(F.col("disclosure") >= settings.threshold).select("identifier", "term", "disclosure")


def _occurrences(text: pa.Array, terms: pa.Array) -> pa.Array:
    """Spans of all occurrences of the terms (hashes) in each text, outside its identifiers."""
    out = []
    for whole, wanted in zip(text.to_pylist(), terms.to_pylist()):
        words = list(_TERM.finditer(whole))
        hits = np.flatnonzero(np.isin(term_hashes([m[0] for m in words]).view(np.int64), np.array(wanted, dtype=np.int64)))
        apart = _apart_from(span for spans in identifiers(whole).values() for span in spans)
        out.append([{"start": words[i].start(), "end": words[i].end()} for i in hits if apart(words[i])])
    return pa.array(out, type=pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))


def find_personal_data(docs: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Personal data of every row of `docs`.

    Returns `doc_id`, `text_hash`, `found` (spans of identifiers: by kind as in KINDS, then
    start) and `terms` (spans of revealing terms, by start).  Offsets count code points,
    ends are exclusive.  NULL and empty texts have none; repeated rows are all returned.
    """
    scanned = kept(_scan(docs, settings))
    revealing = broadcast_if_small(kept(disclosing_terms(docs, scanned, settings)), BROADCAST_ROWS)
    holders = scanned.where(F.size("held") > 0).select(F.col("doc_id").alias("in_doc"), F.col("text_hash").alias("in_text"), F.explode("held").alias("identifier"))
    holders = holders.join(revealing, "identifier").groupBy("in_doc", "in_text").agg(F.collect_set("term").alias("wanted"))
    holders = broadcast_if_small(kept(holders), BROADCAST_ROWS)
    # Only the texts that hold such an identifier are read again.
    holds = F.col("doc_id").eqNullSafe(F.col("in_doc")) & (F.xxhash64("text") == F.col("in_text"))
    occurrences = F.arrow_udf(_occurrences, "array<struct<start:int,end:int>>")
    spans = docs.select("doc_id", "text").join(holders, holds).select("in_doc", "in_text", occurrences("text", "wanted").alias("terms"))
    spans = broadcast_if_small(kept(spans.dropDuplicates(["in_doc", "in_text"])), BROADCAST_ROWS // 10)
    same = F.col("doc_id").eqNullSafe(F.col("in_doc")) & (F.col("text_hash") == F.col("in_text"))
    none = F.array().cast("array<struct<start:int,end:int>>")
    return scanned.join(spans, same, "left").select("doc_id", "text_hash", "found", F.coalesce("terms", none).alias("terms"))


def listed(spans: Column, kind: Column | None = None) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"] if kind is None else kind, s["start"], s["end"])), ",")


def sanitised(docs: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """`docs` with every identifier generalised to its kind in brackets, such as [email], and
    revealing terms removed."""
    found = find_personal_data(docs, settings).where((F.size("found") > 0) | (F.size("terms") > 0)).dropDuplicates(["doc_id", "text_hash"])
    marks, removals = free_name(docs, "marks"), free_name(docs, "removals")
    found = found.select(F.col("doc_id").alias("in_doc"), F.col("text_hash").alias("in_text"), listed(F.col("found")).alias(marks), listed(F.col("terms"), F.lit("")).alias(removals))

    @F.arrow_udf("string")
    def rewrite(text: pa.Array, marks: pa.Array, removals: pa.Array) -> pa.Array:
        out = []
        for whole, *lists in zip(text.to_pylist(), marks.to_pylist(), removals.to_pylist()):
            if whole is not None and lists[0] is not None:
                spans = [s.split(":") for one in lists for s in one.split(",") if s]
                pieces, done = [], 0
                for start, end, kind in sorted((int(a), -int(b), k) for k, a, b in spans):
                    if start >= done:
                        pieces += [whole[done:start], f"[{kind}]" if kind else ""]
                    done = max(done, -end)
                whole = "".join(pieces) + whole[done:]
            out.append(whole)
        return pa.array(out, type=pa.string())

    same = docs["doc_id"].eqNullSafe(found["in_doc"]) & (F.xxhash64(docs["text"]) == found["in_text"])
    joined = docs.join(found, same, "left")
    return joined.withColumn("text", rewrite("text", marks, removals)).select(*[F.col(f"`{c}`") for c in docs.columns])
