"""All addresses, numbers and names here are made up for the tests."""

import random
import re

from epitables.llm import personal_data
from epitables.llm.personal_data import identifiers


def by_patterns(text):
    """The same kinds by plain regular expressions over the whole text."""
    out = {"email": [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]}
    ips = re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
    out["ip"] = [m.span() for m in ips if all(int(p) <= 255 for p in m[0].split("."))]
    cards = [(m, re.sub(r"[ -]", "", m[0])) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text)]
    check = lambda d: sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(d[::-1])) % 10 == 0
    out["card"] = [m.span() for m, d in cards if 16 <= len(d) <= 19 and check(d)]
    phones = re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
    out["phone"] = [m.span() for m in phones if 8 <= len(re.sub(r"[^0-9]", "", m[0])) <= 15]
    return out


def test_identifiers_equal_plain_patterns():
    rng = random.Random(8)
    parts = ["a", "é", "@", ".", "-", " ", "+", "1", "25", "256", "0007", "(", ")", "x.y@", "b.co", "4111 1111 1111 1111", "10.0.0.1", "+45 12 34 56 78", "%", "\n"]
    for _ in range(4000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 14)))
        assert identifiers(text) == by_patterns(text), text


def test_long_runs_take_linear_time():
    for part in ("a", "1", "1.", "@", "a@", "+1 ", "1 "):
        identifiers(part * 200_000)


def test_revealing_terms(spark, documents):
    rng = random.Random(9)
    say = lambda n: " ".join(rng.choice(["the", "of", "and", "tree", "river", "stone"]) for _ in range(n))
    rows = [(i, say(30)) for i in range(300)]
    rows += [(1000 + i, f"{say(8)} Quillibert {say(2)} q@mail.example {say(9)}") for i in range(5)]
    # Copies of one passage are one piece of evidence.
    rows += [(2000 + i, "Zanthony wrote z@mail.example today") for i in range(9)]
    rows += [(3000, "Quillibert alone"), (3001, None), (3002, ""), (1000, rows[300][1])]
    docs = documents(rows)
    found = personal_data.find_personal_data(docs).collect()
    assert len(found) == len(rows)
    texts = dict(rows)
    marked = {(r.doc_id, texts[r.doc_id][s.start : s.end]) for r in found for s in r.terms}
    assert marked == {(1000 + i, "Quillibert") for i in range(5)}
    clean = {r.doc_id: r.text for r in personal_data.sanitised(docs).collect()}
    assert "Quillibert" not in clean[1001] and "[email]" in clean[1001] and "q@" not in clean[1001]
    assert clean[3000] == "Quillibert alone" and clean[3001] is None and clean[0] == texts[0]
    assert clean[2003] == "Zanthony wrote [email] today"


def test_revealing_terms_far_from_the_identifier(spark, documents):
    rng = random.Random(10)
    say = lambda n: " ".join(rng.choice(["the", "of", "and", "tree", "river", "stone"]) for _ in range(n))
    rows = [(i, say(30)) for i in range(300)]
    rows += [(1000 + i, f"{say(8)} Quillibert {say(2)} q@mail.example {say(9)}") for i in range(5)]
    # Named again far away, and never beside the address.
    rows += [(2000, f"QUILLIBERT {say(60)} Quillibert {say(2)} q@mail.example {say(60)} Quillibert."), (2001, f"Quillibert {say(60)} q@mail.example")]
    docs = documents(rows)
    texts = dict(rows)
    found = {r.doc_id: [texts[r.doc_id][s.start : s.end] for s in r.terms] for r in personal_data.find_personal_data(docs).collect()}
    assert found[2000] == ["QUILLIBERT", "Quillibert", "Quillibert"] and found[2001] == ["Quillibert"] and found[1000] == ["Quillibert"]
    clean = {r.doc_id: r.text for r in personal_data.sanitised(docs).collect()}
    assert not any("quillibert" in clean[i].lower() for i in (2000, 2001))


def test_empty_table(documents):
    assert personal_data.find_personal_data(documents([])).count() == 0


def test_long_lists_of_addresses(documents):
    """Time rises with the number of addresses, not with its square."""
    import time

    text = "\n".join(f"name{i % 5000} user{i}@example.com" for i in range(100_000))
    docs = documents([(1, text), (2, "nothing")]).withColumnRenamed("lang", "marks").withColumnRenamed("source", "removals")
    start = time.monotonic()
    clean = {r.doc_id: r for r in personal_data.sanitised(docs).collect()}
    assert time.monotonic() - start < 120
    assert clean[1].text.count("[email]") == 100_000 and "@" not in clean[1].text
    assert clean[2].text == "nothing" and clean[2].removals == "web"
