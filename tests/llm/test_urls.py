"""Verdicts on web addresses. All addresses are made up for the tests."""

import random
import re

import numpy as np
import pytest
from pyspark import SparkFiles

from tickertone.llm import urls

RULES = [("org/", "allow"), ("example.org/es/", "block"), ("b.example.org/", "allow"), ("com/fr/", "allow"), ("com/de/", "block"),
         ("shop.com/", "block")]


def expected(url):
    """Host, path and rule, from every rule in turn."""
    if not url or "://" not in url:
        return "", "", None
    host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(len(rule), len(rule.split("/")[0]), rule) for rule, _ in RULES
            if f".{host}".endswith("." + rule.split("/")[0]) and path.startswith("/" + rule.split("/", 1)[1])]
    return host, path, max(fits)[-1] if fits else None


def test_matches_every_rule_tried_in_turn(spark):
    rng = random.Random(4)
    hosts = ["example.org", "B.example.ORG", "a.b.example.org", "shop.com", "myshop.com", "x.com", "notorg", "com", "org.net", ""]
    paths = ["", "/", "/es/", "/es", "/fr/1", "/de/?q=/fr/", "/de/#a", "?x", "/é/\n/", "//"]
    made = [f"{rng.choice(['http', 'https', ''])}://{rng.choice(hosts)}{rng.choice(paths)}" for _ in range(400)]
    made += [None, "", "no address", "http:/x.org/", "http://a://b.org/", "http://" + "a." * 5_000 + "org/x", made[0]]
    pages = spark.createDataFrame([(i, u, "kept out") for i, u in enumerate(made)], "page_id long, url string, verdict string")
    found = urls.judge_urls(pages, urls.build_url_list(spark, RULES)).collect()
    assert {r.page_id: (r.host, r.path, r.rule) for r in found} == {i: expected(u) for i, u in enumerate(made)}
    assert all(r.verdict == dict(RULES).get(r.rule, "allow") for r in found)


def test_words_block_only_where_no_rule_fits(spark):
    pages = spark.createDataFrame([(1, "http://best-casino.net/"), (2, "http://casino.org/"), (3, "http://casinos.net/"), (None, None)],
                                  "page_id long, url string")
    known = urls.build_url_list(spark, RULES)
    found = {r.page_id: (r.verdict, r.word) for r in urls.judge_urls(pages, known).collect()}
    assert found == {1: ("block", "casino"), 2: ("allow", None), 3: ("allow", None), None: ("allow", None)}
    assert urls.judge_urls(pages.limit(0), known).count() == 0


def test_texts_that_share_a_digest_are_told_apart(spark, monkeypatch):
    monkeypatch.setattr(urls, "digest", len)
    known = urls.UrlList(SparkFiles.get(urls.build_url_list(spark, RULES)))
    texts = known.entries.to_pylist()
    assert known.find(texts).tolist() == list(range(len(texts)))
    assert (known.find(["abc", "xyz/", ""]) == np.array([-1, -1, -1])).all()


def test_empty_list_and_bad_rules(spark):
    pages = spark.createDataFrame([(1, "http://a.org/")], "page_id long, url string")
    assert urls.judge_urls(pages, urls.build_url_list(spark, [], [])).first().verdict == "allow"
    for rule in (("org", "block"), ("/x", "block"), ("org/", "maybe")):
        with pytest.raises(ValueError):
            urls.build_url_list(spark, [rule])
