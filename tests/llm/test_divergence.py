import random
import re
from collections import Counter, defaultdict

import numpy as np

from epitables.llm import divergence

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")


def brute(docs, top):
    """Every probability of every term, from the definition."""
    groups, in_docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in docs:
        words = [w.translate({c: c + 32 for c in range(65, 91)}) for w in TERM.findall(text or "")]
        groups[lang or "", source or ""].update(words)
        in_docs[lang or ""].update(set(words))
    out = []
    for lang in in_docs:
        terms = [t for t, n in in_docs[lang].items() if n >= 3]
        sources = {s: c for (x, s), c in groups.items() if x == lang}

        def chances(counts):
            n = sum(counts[t] for t in terms)
            return {t: 1 + 10**9 * (counts[t] + 1) // (n + len(terms)) for t in terms}

        whole, p = chances(sum(sources.values(), Counter())), {s: chances(c) for s, c in sources.items()}
        for s in sources:
            pairs = [(-sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in terms), o) for o in sources if o != s]
            apart = [(-((p[s][t] - whole[t]) ** 2 // whole[t]), t) for t in terms if sources[s][t] and p[s][t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(apart)[:top])):
                out += [(lang, s, part, item, -value, rank) for rank, (value, item) in enumerate(found, 1)]
    return sorted(out)


def test_equals_brute_force(spark):
    rng = random.Random(9)
    words = [f"{a}{b}" for a in ("Ab", "c", "é", "É", "z") for b in "abcdefghijkl"] + ["x1y", "don't", "日本"]
    docs = []
    for _ in range(300):
        chosen = rng.sample(words, 12)
        docs.append((" ".join(rng.choice(chosen) for _ in range(rng.randrange(1, 40))), rng.choice(["en", "de", None, ""]), rng.choice(["a", "b", "c", None])))
    docs += [(None, "en", "empty"), ("rare", "xx", "p"), ("words", "xx", "q"), (None, None, None), ("one " * 50_000, "en", "a")]
    table = spark.createDataFrame(docs, "text string, lang string, source string")
    for top in (3, 200):
        got = divergence.audit(table.repartition(5), divergence.Settings(top=top)).collect()
        assert sorted(map(tuple, got)) == brute(docs, top)


def test_skyband_keeps_what_few_dominate():
    rng = np.random.default_rng(2)
    n, n_lang, place = rng.integers(1, 30, 2000), rng.integers(30, 90, 2000), rng.permutation(2000)
    beaten = (n >= n[:, None]) & (n_lang <= n_lang[:, None]) & (place < place[:, None])
    assert sorted(divergence.skyband(n, n_lang, place, 7)) == np.flatnonzero(beaten.sum(axis=1) < 7).tolist()


def test_empty_table(spark):
    assert divergence.audit(spark.createDataFrame([], "text string, lang string, source string")).count() == 0
