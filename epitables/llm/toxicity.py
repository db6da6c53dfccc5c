"""Toxicity scores from FTRL-proximal logistic regression over hashed word n-grams.

Features are single words, pairs of neighbours, pairs that skip a word, and word stems
(the first bytes of longer words, for inflected forms), hashed into one weight table.
FTRL-proximal keeps a learning rate per feature and an L1 penalty that leaves most
weights exactly 0, so the trained table is small enough to travel with every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epitables.llm.hashing import ALPHANUMERIC, U64, Words, mix, text_chunks


@dataclass(frozen=True)
class Settings:
    """Training parameters.

    `most_rows` bounds the labelled rows used for training (a seeded random sample where
    there are more); scoring always covers every row and every word.  Each visit of a row
    in training uses a random `kept_share` of its features, so that a single telling word
    comes to weigh enough on its own."""

    most_rows: int = 8_000
    epochs: int = 5
    table_bits: int = 20
    rate: float = 1.0
    smoothing: float = 1.0
    l1: float = 4.0
    l2: float = 0.0
    kept_share: float = 0.4
    stems: tuple[int, ...] = (4, 5, 6, 7, 8)


def features(column: pa.Array, settings: Settings) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Hashed features of each row: yields the first row of a run, slots in the weight
    table (repeats included) and the row (within the run) of each."""
    mask = U64((1 << settings.table_bits) - 1)
    for first, last, data, offsets in text_chunks(column):
        words = Words(data, offsets, ALPHANUMERIC)
        row = np.repeat(np.arange(last - first), np.diff(words.bounds))
        one = words.hashes()
        found, rows = [one], [row]
        for kind, gap in ((1, 1), (2, 2)):
            same = row[gap:] == row[:-gap]
            found.append(mix(one[:-gap] * U64(3) + one[gap:] + U64(kind))[same])
            rows.append(row[gap:][same])
        size = words.ends - words.starts
        for n in settings.stems:
            longer = size > n
            found.append(mix(words.hashes(n) + U64(100 + n))[longer])
            rows.append(row[longer])
        yield first, (np.concatenate(found) & mask).astype(np.int32), np.concatenate(rows)


def train_ftrl(rows: list[np.ndarray], labels: np.ndarray, settings: Settings, seed: int = 0) -> tuple[np.ndarray, float]:
    """Weights and intercept from each row's distinct feature slots and its 0/1 label."""
    size = 1 << settings.table_bits
    z, n = np.zeros(size), np.zeros(size)
    bias_z = bias_n = 0.0
    order = np.random.default_rng(seed)

    def weight(z, n):
        shrunk = np.sign(z) * np.maximum(np.abs(z) - settings.l1, 0)
        return -shrunk / ((settings.smoothing + np.sqrt(n)) / settings.rate + settings.l2)

    def bias():
        return -bias_z / ((settings.smoothing + np.sqrt(bias_n)) / settings.rate)

    for _ in range(settings.epochs):
        for i in order.permutation(len(rows)):
            at = rows[i][order.random(len(rows[i])) < settings.kept_share]
            zi, ni = z[at], n[at]
            w = weight(zi, ni)
            b = bias()
            gradient = 1 / (1 + np.exp(-np.clip(w.sum() + b, -35, 35))) - labels[i]
            square = gradient * gradient
            step = (np.sqrt(ni + square) - np.sqrt(ni)) / settings.rate
            z[at] = zi + gradient - step * w
            n[at] = ni + square
            bias_z += gradient - (np.sqrt(bias_n + square) - np.sqrt(bias_n)) / settings.rate * b
            bias_n += square
    return weight(z, n).astype(np.float32), float(bias())


def distinct_slots(column: pa.Array, settings: Settings) -> list[np.ndarray]:
    out: list[np.ndarray] = [np.empty(0, dtype=np.int32)] * len(column)
    for first, slots, rows in features(column, settings):
        keys = np.unique(rows.astype(np.int64) << 32 | slots)
        bounds = np.searchsorted(keys >> 32, np.arange(rows.max(initial=-1) + 2))
        for k in range(len(bounds) - 1):
            out[first + k] = (keys[bounds[k] : bounds[k + 1]] & 0xFFFFFFFF).astype(np.int32)
    return out


def score_texts(column: pa.Array, slots: np.ndarray, weights: np.ndarray, bias: float, settings: Settings) -> np.ndarray:
    """Probability of label 1 for every text; `slots` are those with a weight, sorted."""
    table = np.zeros(1 << settings.table_bits, dtype=np.float32)
    table[slots] = weights
    total = np.full(len(column), bias)
    for first, found, rows in features(column, settings):
        used = np.flatnonzero(table[found])
        keys = np.unique(rows[used].astype(np.int64) << 32 | found[used])
        np.add.at(total, first + (keys >> 32), table[keys & 0xFFFFFFFF])
    return 1 / (1 + np.exp(-np.clip(total, -35, 35)))


@dataclass(frozen=True)
class Model:
    """The feature slots with a weight, their weights, and the intercept."""

    slots: np.ndarray
    weights: np.ndarray
    bias: float
    settings: Settings


def fit(docs: DataFrame, labels: DataFrame, settings: Settings = Settings(), seed: int = 0) -> Model:
    """Train on the rows of `labels` (`doc_id`, `toxic` 0 or 1) that have a document.

    One task trains, on at most about `settings.most_rows` texts.  Rows with a NULL label
    are left out, repeated ones count once.  Without usable rows every score is 0.5.
    """
    labels = labels.where("toxic is not null").select(F.col("doc_id").alias("labelled"), "toxic").dropDuplicates(["labelled"])
    share = min(1.0, settings.most_rows / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64(F.lit(seed), "labelled"), F.lit(1 << 30)) < int(share * (1 << 30)))
    # The sample's bound is that of the broadcast as well.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled"))

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, found, toxic = [], [], []
        for batch in batches:
            ids += batch.column(0).to_pylist()
            found += distinct_slots(batch.column(1), settings)
            toxic += batch.column(2).to_pylist()
        # The order in which rows arrive differs between runs.
        order = sorted(range(len(ids)), key=lambda i: (ids[i], len(found[i]), toxic[i]))
        weights, bias = train_ftrl([found[i] for i in order], np.array([float(toxic[i]) for i in order]), settings, seed)
        slots = np.flatnonzero(weights).astype(np.int32)
        yield pa.RecordBatch.from_pydict({"slots": [slots.tobytes()], "weights": [weights[slots].tobytes()], "bias": [bias]})

    narrow = rows.select("doc_id", "text", F.col("toxic").cast("int").alias("toxic")).repartition(1)
    trained = narrow.mapInArrow(train, "slots binary, weights binary, bias double").first()
    if trained is None:
        return Model(np.empty(0, np.int32), np.empty(0, np.float32), 0.0, settings)
    return Model(np.frombuffer(trained.slots, np.int32), np.frombuffer(trained.weights, np.float32), trained.bias, settings)


def toxicity(text: Column, model: Model) -> Column:
    """Score from 0 to 1 of every text, whole; NULL and empty texts get the intercept's."""

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        return pa.array(score_texts(column, model.slots, model.weights, model.bias, model.settings))

    return score(text)
