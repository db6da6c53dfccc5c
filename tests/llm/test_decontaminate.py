import random
import re

from epitables.llm import decontaminate

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def by_hand(docs, items, window=10):
    """Slide every window over every document."""
    out = {}
    for doc_id, text in docs:
        words, hit, found = WORD.findall(lower(text)), set(), set()
        for item_id, item in items:
            w = WORD.findall(lower(item))
            n = min(window, len(w))
            for a in range(len(w) - n + 1 if n else 0):
                for b in range(len(words) - n + 1):
                    if words[b : b + n] == w[a : a + n]:
                        hit |= set(range(b, b + n))
                        found.add(str(item_id))
        out[doc_id] = (len(words), len(hit), sorted(found))
    return out


def test_greek_capitals_joined_by_full_stops(spark, documents):
    # Alone, the lower case of each word ends with another letter than inside the text.
    text = ".".join(f"{c}ΑΣ" for c in "ΒΓΔΖΘΚΛΜΝΞΠΡ")
    benchmark = spark.createDataFrame([(1, text)], "item_id long, text string")
    [row] = decontaminate.contamination(documents([(1, text)]), benchmark).collect()
    assert (row.n_words, row.n_hit) == (12, 12)


def test_every_hit_word_and_item_is_found(spark, documents):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(40)] + ["Été", "ß", "straße", "7"]
    say = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(i, say(rng.randint(8, 40))) for i in range(12)] + [(50, "Only Three Words"), (51, ""), (52, None), (53, "--")]
    items.append((60, items[0][1]))  # the same text under another id
    docs = []
    for i in range(60):
        words = say(rng.randint(0, 50)).split()
        if i % 2:
            source = items[rng.randrange(12)][1].split()
            a = rng.randint(0, max(0, len(source) - 10))
            words[5:5] = source[a : a + rng.choice([9, 10, 11, 25])]
        docs.append((i, rng.choice([" ", ", ", "\n"]).join(words).upper() if i % 3 else " ".join(words)))
    docs += [(100, "so only, THREE\nwords; here"), (101, None), (102, ""), (103, items[0][1]), (104, " " + items[0][1] + " " + items[0][1])]
    found = decontaminate.contamination(documents(docs), spark.createDataFrame(items, "item_id long, text string"))
    got = {r.doc_id: (r.n_words, r.n_hit, list(r["items"])) for r in found.collect()}
    assert got == by_hand(docs, items)
    assert got[100][1] == 3 and got[103][2] == ["0", "60"]


def test_clean_documents_and_spans(spark, documents):
    passage = " ".join(f"p{i}" for i in range(12))
    items = spark.createDataFrame([(1, passage)], "item_id long, text string")
    docs = documents([(1, "a b c"), (2, f"(start) {passage}, end."), (3, None), (3, passage), (1, "a b c")])
    docs = docs.withColumnRenamed("lang", "text_hash")
    left = decontaminate.clean_documents(docs, items)
    assert left.columns == docs.columns
    assert sorted((r.doc_id, r.text) for r in left.collect() if r.text) == [(1, "a b c"), (1, "a b c")]
    assert left.count() == 3
    cut = {r.text for r in decontaminate.without_spans(docs, items).collect()}
    assert cut == {"a b c", "(start) end.", None, ""}


def test_empty_tables(spark, documents):
    none = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.contamination(documents([(1, "a")]), none).first().contaminated is False
    some = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert decontaminate.contamination(documents([]), some).count() == 0


def test_columns_with_clashing_names(spark):
    words = " ".join(f"w{i}" for i in range(10))
    docs = spark.createDataFrame([(1, f"before {words} after", "kept")], "doc_id long, text string, hit_spans string")
    benchmark = spark.createDataFrame([("item", words)], "item_id string, text string")
    assert [tuple(r) for r in decontaminate.without_spans(docs, benchmark).collect()] == [(1, "before after", "kept")]
