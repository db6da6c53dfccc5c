import random
import re

from epitables.llm.url_filter import GlobAutomaton, Rule, judge_urls

RULES = [Rule("allow", "com"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/"), Rule("block", "net", "/es/")]


def test_automaton_agrees_with_regular_expressions():
    rng = random.Random(3)
    rules = [Rule("block", "".join(rng.choices("ab.*?", k=rng.randint(1, 5))), "/" + "".join(rng.choices("ab/*?", k=rng.randint(0, 40)))) for _ in range(40)]
    hosts = ["".join(rng.choices("ab.", k=rng.randint(0, 8))) for _ in range(300)]
    paths = [rng.choice(["", "/"]) + "".join(rng.choices("ab/é", k=rng.randint(0, 60))) for _ in range(300)]
    part = lambda p, anything: "".join({"*": anything + "*", "?": anything}.get(c, re.escape(c)) for c in p).encode()
    got = GlobAutomaton(rules).matches(hosts, paths)
    for j, rule in enumerate(rules):
        host = re.compile(b".*\\." + part(rule.host, "."), re.S)
        path = re.compile(part(rule.path, "."), re.S)
        want = [bool(host.fullmatch(f".{h}".encode()) and path.match(p.encode())) for h, p in zip(hosts, paths)]
        assert got[:, j].tolist() == want, rule


def test_longest_rule_wins(spark):
    cases = {
        "http://Example.COM/en/1?x=/en/": ("example.com", "/en/1", "example.com/en/", "block"),
        "https://a.www.example.com/en/": ("a.www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "http://x.net/es/a.com/": ("x.net", "/es/a.com/", "net/es/", "block"),
        "http://x.org/a.com/": ("x.org", "/a.com/", None, "allow"),
        "http://x.com": ("x.com", "", None, "allow"),
        "x.com/en/": ("", "", None, "allow"),
        "://": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "http://é.com/" + "a" * 100_000: ("é.com", "/" + "a" * 100_000, "com/", "allow"),
    }
    pages = spark.createDataFrame([(u, i) for i, u in enumerate(cases)], "url string, rule_number int")
    judged = judge_urls(pages.union(pages), RULES)
    assert judged.columns == ["url", "rule_number", "host", "path", "rule", "verdict"]
    assert judged.count() == 2 * len(cases)
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in judged.collect()} == cases
    assert judge_urls(pages.limit(0), RULES).count() == 0
    assert {r.verdict for r in judge_urls(pages, [], "block").collect()} == {"block"}
