"""URL rules as one bit-parallel automaton.

Rules are glob patterns (`*` any run of characters, `?` any one) over a canonical URL.
All patterns are packed side by side into rows of 64-bit words, one bit per pattern
position (Shift-And).  Reading one character moves every position of every pattern at
once: shift the bits, keep those whose pattern has that character next, and let the
positions before a `*` stay.  A whole batch of URLs is read in step, so the cost is one
vector operation per character and mask word, however many rules there are.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epitables.llm.frames import free_name, lower_ascii

# Stands between host and path in a canonical URL: no byte of UTF-8 text, so a host
# pattern never matches inside a path.
_BORDER = 256
_SYMBOLS = 257


@dataclass(frozen=True)
class Rule:
    """`verdict` for URLs of `host` and its subdomains whose path starts with `path`.

    Both may hold the wildcards `*` and `?`; `*` in a host stays within the host."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


class GlobAutomaton:
    """All rules as masks of 64-bit words."""

    def __init__(self, rules: list[Rule]):
        symbols, stays, starts, ends = [], [], [], []
        for rule in rules:
            # A subdomain ends in "." + host; canonical URLs start with ".".
            tokens = ["*", *b".", *self._tokens(rule.host), _BORDER, *self._tokens(rule.path), "*"]
            starts.append(len(symbols))
            symbols.append(None)
            stays.append(False)
            for t in tokens:
                if t == "*":
                    stays[-1] = True
                else:
                    symbols.append(t)
                    stays.append(False)
            ends.append(len(symbols) - 1)
        self.n_words = max(1, -(-len(symbols) // 64))
        self.next = np.zeros((_SYMBOLS, self.n_words), dtype=np.uint64)
        self.stay = np.zeros((_SYMBOLS, self.n_words), dtype=np.uint64)
        self.start = np.zeros(self.n_words, dtype=np.uint64)
        self.ends = np.array(ends, dtype=np.int64)
        for at, symbol in enumerate(symbols):
            word, bit = at // 64, np.uint64(1 << (at % 64))
            if symbol == "?":
                self.next[:_BORDER, word] |= bit
            elif symbol is not None:
                self.next[symbol, word] |= bit
            if stays[at]:
                # A star reads anything, but one in the host doesn't leave the host.
                self.stay[:_BORDER, word] |= bit
        for at in starts:
            self.start[at // 64] |= np.uint64(1 << (at % 64))

    @staticmethod
    def _tokens(pattern: str) -> list:
        out: list = []
        for c in pattern:
            out.extend([c] if c in "*?" else c.encode())
        return out

    def matches(self, hosts: list[str], paths: list[str]) -> np.ndarray:
        """Boolean matrix, URLs by rules."""
        codes = [np.frombuffer(f".{h}".encode(), dtype=np.uint8) for h in hosts]
        tails = [np.frombuffer(p.encode(), dtype=np.uint8) for p in paths]
        lengths = np.array([len(a) + 1 + len(b) for a, b in zip(codes, tails)], dtype=np.int64)
        # Longest first: the URLs still being read are then always a prefix.
        order = np.argsort(-lengths, kind="stable")
        offsets = np.concatenate([[0], np.cumsum(lengths[order])])
        text = np.empty(offsets[-1], dtype=np.int16)
        for k, i in enumerate(order):
            a = offsets[k]
            text[a : a + len(codes[i])] = codes[i]
            text[a + len(codes[i])] = _BORDER
            text[a + len(codes[i]) + 1 : offsets[k + 1]] = tails[i]
        state = np.tile(self.start, (len(order), 1))
        reading = len(order)
        for step in range(int(lengths.max(initial=0))):
            while lengths[order[reading - 1]] <= step:
                reading -= 1
            symbol = text[offsets[:reading] + step]
            now = state[:reading]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:reading] = (moved & self.next[symbol]) | (now & self.stay[symbol])
        hit = (state[:, self.ends // 64] >> (self.ends % 64).astype(np.uint64)) & np.uint64(1)
        out = np.empty(hit.shape, dtype=bool)
        out[order] = hit.astype(bool)
        return out


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for NULL or without `://`."""
    host, path = (F.coalesce(F.regexp_extract(url, r"://([^/?#]*)([^?#]*)", k), F.lit("")) for k in (1, 2))
    return lower_ascii(host), path


def judge_urls(pages: DataFrame, rules: list[Rule], default: str = "allow") -> DataFrame:
    """Verdict on every URL: that of the longest rule that fits, or `default`.

    Returns the columns of `pages` with `host`, `path`, `rule` (NULL when none fits) and
    `verdict`, which replace columns of those names.  Rules of equal length rank in the
    given order.
    """
    # Longest first, so the first match decides.
    ranked = sorted(rules, key=lambda r: -len(r.name))
    automaton = GlobAutomaton(ranked)

    @F.pandas_udf("int")
    def first_match(host: pd.Series, path: pd.Series) -> pd.Series:
        if not len(host) or not ranked:
            return pd.Series(np.full(len(host), -1), dtype="int32")
        found = automaton.matches(host.tolist(), path.tolist())
        return pd.Series(np.where(found.any(axis=1), found.argmax(axis=1), -1).astype("int32"))

    def pick(values: list[str], otherwise: Column) -> Column:
        if not values:
            return otherwise
        named = F.create_map(*[F.lit(x) for pair in enumerate(values) for x in pair])
        return F.coalesce(F.element_at(named, F.col(number)), otherwise)

    number = free_name(pages, "rule_number")
    host, path = url_parts(F.col("url"))
    judged = pages.withColumns({"host": host, "path": path}).withColumn(number, first_match("host", "path"))
    rule = pick([r.name for r in ranked], F.lit(None).cast("string"))
    return judged.withColumns({"rule": rule, "verdict": pick([r.verdict for r in ranked], F.lit(default))}).drop(number)
