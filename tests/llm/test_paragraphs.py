import random

import numpy as np

from epitables.llm import paragraphs


def test_repeated_passages(spark, documents):
    rng = random.Random(6)
    say = lambda n: " ".join(f"w{rng.randrange(99999)}" for _ in range(n))
    passage = [f"{say(14)}." for _ in range(5)]
    near = passage[0].replace(passage[0].split()[-1], "other.")
    rows = [(i, "\n".join(f"{say(20)}." for _ in range(4))) for i in range(20)]
    rows += [(100, f"{say(12)}.\n{' '.join(passage[:2])}\nend"), (101, f"{say(12)}.\n{' '.join(passage[:2])}\n")]
    # Inside one long line, and with its last word changed.
    rows += [(102, " ".join([f"{say(30)}.", f"{say(30)}.", *passage, f"{say(30)}."])), (103, " ".join([f"{say(40)}.", f"{say(40)}.", *passage, "End."])), (104, near)]
    # Repeats inside one document only, short lines, no text.
    same = f"{say(20)}."
    rows += [(105, f"{same}\n{same}"), (106, "a b c"), (107, "a b c"), (108, None), (109, "")]
    docs = documents(rows)
    got = paragraphs.repeated_paragraphs(docs).collect()
    assert {r.doc_id for r in got} == {100, 101, 102, 103, 104}
    assert {(r.doc_id, r.paragraph) for r in got if not r.removed} == {(100, 1), (100, 2), (102, 4), (102, 5), (102, 6)}
    assert {r.doc_id for r in got if r.first_doc_id == 100} == {100, 101, 102, 103, 104}
    assert {r.doc_id for r in got if r.first_doc_id == 102} == {102, 103}
    left = {r.doc_id: r.text for r in paragraphs.without_repeats(docs).collect()}
    texts = dict(rows)
    assert all(left[i] == texts[i] for i in texts if i not in (101, 102, 103, 104))
    assert left[102] == texts[102].replace(" ".join(passage[:2]) + " ", "")
    assert left[101] == texts[101].replace(" ".join(passage[:2]) + "\n", "") and left[104] == ""
    assert not any(s in left[103] for s in passage) and left[103].endswith("End.")


def test_passages_are_found_wherever_they_stand(documents):
    rng = random.Random(7)
    say = lambda n: " ".join(f"w{rng.randrange(99999)}" for _ in range(n)) + "."
    # A passage of long sentences alone on its line, inside a short line and inside a long one.
    whole = f"{say(15)} {say(14)} {say(16)} {say(12)}"
    # One of short sentences, and one of short lines.
    short, lines = " ".join(say(4) for _ in range(13)), "\n".join(say(5) for _ in range(11))
    before, after = say(11), say(3)
    rows = [(1, whole), (2, f"{before} {whole} {after}"), (3, f"{say(90)} {whole} {say(3)}")]
    rows += [(4, f"{say(3)} {short} {say(20)}"), (5, f"{say(12)}\n{say(2)} {short} {say(2)} {say(9)}")]
    rows += [(6, f"{say(3)}\n{lines}\n{say(3)}"), (7, f"{say(30)}\n{lines}\n{say(4)} {say(7)}")]
    # Short sentences that repeat alone say nothing.
    rows += [(8, f"{after} {say(20)}"), (9, f"{say(20)} {after}")]
    left = {r.doc_id: r.text for r in paragraphs.without_repeats(documents(rows)).collect()}
    texts = dict(rows)
    assert all(left[i] == texts[i] for i in (1, 4, 6, 8, 9))
    assert left[2] == f"{before} {after}"
    assert left[3] == texts[3].replace(whole + " ", "") and left[5] == texts[5].replace(short + " ", "") and left[7] == texts[7].replace(lines + "\n", "")


def test_empty_table(documents):
    assert paragraphs.repeated_paragraphs(documents([])).count() == 0


def test_both_ways_of_cutting_agree(spark):
    """Places found in the bytes of a text are those at which `without_repeats` cuts it."""
    long = "Ä ß. " * 100
    texts = ["", "\n", "a\nb", "a\n\n b. c", long, f"x\n{long}\ny! z", long[:398] + ".\n. .", f"{long[:395]}é. é\n", ". ", "é" * 399 + "\n", "é" * 398 + ". b"]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    want = {r.i: [p for p in r.pieces if p] for r in df.select("i", paragraphs._pieces(df.text).alias("pieces")).collect()}
    data = np.frombuffer("".join(texts).encode(), dtype=np.uint8)
    offsets = np.cumsum([0] + [len(t.encode()) for t in texts])
    cuts = paragraphs._cuts(data, offsets)
    for i, (start, end) in enumerate(zip(offsets, offsets[1:])):
        inside = cuts[(cuts >= start) & (cuts <= end)]
        assert [data[a:b].tobytes().decode() for a, b in zip(inside, inside[1:])] == want[i]


def test_rows_without_id_and_repeated_rows(spark):
    line = " ".join(f"word{i}" for i in range(12))
    rows = [(None, line), (1, line), (1, line), (2, "short"), (3, f"{line}\n{line}")]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, gone string")
    got = sorted((r.doc_id, r.paragraph, r.removed) for r in paragraphs.repeated_paragraphs(docs).collect())
    assert got == [(1, 0, False), (1, 0, False), (3, 0, True), (3, 1, True)]
    left = paragraphs.without_repeats(docs)
    assert left.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in left.collect()) == [(0, line), (1, line), (1, line), (2, "short"), (3, "")]


def test_only_passages_of_some_length_count(documents):
    rng = random.Random(8)
    say = lambda n: " ".join(f"w{rng.randrange(99999)}" for _ in range(n)) + "."
    phrase, sentences = say(14), [say(13), say(4), say(15), say(20)]
    rows = [(1, f"{say(20)}\n{phrase}\n{say(20)}"), (2, f"{phrase} {say(30)}\n{phrase}"), (2, f"{phrase} {say(30)}\n{phrase}")]
    # One passage, with blank lines between its sentences in one document.
    rows += [(3, f"{say(12)} {' '.join(sentences)} {say(12)}"), (4, "\n\n".join([say(11), *sentences, say(11)]))]
    docs = documents(rows)
    got = {(r.doc_id, r.paragraph) for r in paragraphs.repeated_paragraphs(docs, paragraphs.Settings(passage_words=50)).collect()}
    assert got == {(3, 1), (3, 2), (3, 3), (3, 4), (4, 2), (4, 4), (4, 6), (4, 8)}
    assert {r.doc_id for r in paragraphs.repeated_paragraphs(docs).collect()} == {1, 2, 3, 4}


def test_hashes_that_occur_twice(spark, monkeypatch):
    """Made-up hashes, counted in many packs; an ending that equals the id counts once."""
    monkeypatch.setattr(paragraphs, "KEYS_PER_PACK", 1_000)
    rng = random.Random(9)
    hashes = [rng.getrandbits(64) - 2**63 for _ in range(5_000)]
    twice, once = hashes[:1_000], hashes[1_000:]
    rows = [(h, None, [twice[(i + 1) % 1_000]]) for i, h in enumerate(twice)] + [(h, h, None) for h in once[:2_000]]
    rows += [(a, b, None) for a, b in zip(once[2_000:3_000], once[3_000:])]
    places = spark.createDataFrame(rows, "id long, ending long, bands array<long>").repartition(7)
    low = lambda h: h % 2**32
    assert {low(r.key) for r in paragraphs._repeated_hashes(places).collect()} == {low(h) for h in twice}
    assert paragraphs._repeated_hashes(places.limit(0)).count() == 0


def test_passages_that_start_and_end_inside_sentences(documents):
    rng = random.Random(10)
    say = lambda n: " ".join(f"w{rng.randrange(99999)}" for _ in range(n))
    # Its whole sentence alone is too short, another has none, and one is a phrase only.
    cut, whole, phrase = f"{say(20)}. {say(15)}. {say(18)}", say(55), f"{say(12)}. {say(12)}"
    rows = [(k + i, f"{say(30)}. {say(5 + i)} {shared} {say(9 - i)}. {say(30)}.") for k, shared in ((10, cut), (20, whole), (30, phrase)) for i in (0, 1)]
    rows += [(40 + i, f"{say(60)}. {say(20)}.") for i in range(20)]
    got = {(r.doc_id, r.paragraph): r for r in paragraphs.repeated_paragraphs(documents(rows), paragraphs.Settings(passage_words=50)).collect()}
    assert set(got) == {(10, 2), (11, 2), (20, 1), (21, 1)}
    assert [k for k, r in got.items() if r.removed] == [(11, 2)]
    assert got[20, 1].cluster == got[21, 1].cluster and got[21, 1].first_doc_id == 20


def test_runs_of_words_are_found_at_any_place(documents):
    rng = random.Random(11)
    say = lambda n: " ".join(f"w{rng.randrange(99999)}" for _ in range(n))
    shared = [say(n) for n in range(23, 83)]
    rows = [(2 * i + k, f"{say(rng.randrange(40))} {run}\n{say(rng.randrange(40))}") for i, run in enumerate(shared) for k in (0, 1)]
    found = {r.doc_id: r.n_words for r in paragraphs._repeated_runs(documents(rows)).collect()}
    assert all(n - 14 <= found[2 * i + k] <= n for i, n in enumerate(range(23, 83)) for k in (0, 1))
