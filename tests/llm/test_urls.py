"""URL filter: parts and rules against plain Python, trees on held-out URLs.  All URLs are made up for the tests."""

from __future__ import annotations

import random

from grainsilo.llm import urls

RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]
ODD = [
    (None, "", "", None), ("no scheme.net/", "", "", None), ("http://A.Example.NET/en/1", "a.example.net", "/en/1", "example.net/en/"),
    ("http://x.net", "x.net", "", None), ("http://notexample.com/de/", "notexample.com", "/de/", None), ("x\n://example.com/de/?q=://net/", "example.com", "/de/", "example.com/de/"),
    ("http://org/fr/#://", "org", "/fr/", "org/fr/"), ("http://Ä.net/", "Ä.net", "/", "net/"), ("", "", "", None),
]


def test_parts_and_rules(spark):
    pages = spark.createDataFrame([(i, u[0], "x") for i, u in enumerate(ODD)], "page_id long, url string, rule string")
    none = spark.createDataFrame([], "url string, label int")
    for r in urls.judge_urls(pages, none, RULES).collect():
        assert (r.host, r.path, r.rule) == ODD[r.page_id][1:]
        assert r.verdict == ("block" if r.rule in ("net/", "example.com/de/") else "allow")
    assert urls.judge_urls(pages.limit(0), none, RULES).count() == 0


def test_trees_tell_unseen_urls_apart(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choices("abcdeiou", k=5))
    good = [(f"https://www.{word()}.example.org/{word()}/{word()}.html", 0) for _ in range(400)]
    bad = [(f"http://{word()}-{rng.randrange(10**6)}-{word()}.example.org/?{word()}={rng.randrange(10**9)}&r={word()}", 1) for _ in range(200)]
    rows = good + bad
    rng.shuffle(rows)
    labelled = spark.createDataFrame(rows[:400], "url string, label int")
    pages = spark.createDataFrame([(i, u) for i, (u, _) in enumerate(rows[400:])], "page_id long, url string")
    judged = urls.judge_urls(pages, labelled, []).collect()
    right = [(r.verdict == "block") == bool(rows[400 + r.page_id][1]) for r in judged]
    assert len(right) == 200 and sum(right) >= 190


def test_hosts_outside_the_sample_count(spark):
    """Only the hosts' labels tell these URLs apart, and the trees are fitted on a small part of them."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdeiou", k=6))
    hosts = [(f"{word()}.example", i % 2) for i in range(1000)]
    rows = [(f"http://{name}/{word()}", label) for name, label in hosts for _ in range(6)]
    model = urls.UrlFilter(spark.createDataFrame(rows, "url string, label int"), training_rows=1200)
    pages = spark.createDataFrame([(f"http://{name}/{word()}", label) for name, label in hosts], "url string, label int")
    right = [(r["_score"] >= 0.5) == bool(r.label) for r in model.judge(pages, "url").collect()]
    assert len(right) == 1000 and sum(right) >= 990
