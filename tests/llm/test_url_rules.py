"""Rules for parts of sites against a plain search through all rules."""

from __future__ import annotations

import random
import re

from tessera.llm import url_rules

PAGES = "page_id long, url string, html string, site string, depth long, rule string, slice int"
RULES = "host string, path string, verdict string"


def longest_rule(url, rules):
    match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1], match[2]) if match else ("", "")
    host = re.sub("[A-Z]", lambda x: x[0].lower(), host)
    fits = [r for r in rules if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
    best = max(fits, key=lambda r: (len(r[0] + r[1]), len(r[0])), default=None)
    return host, path, best and best[0] + best[1], best[2] if best else "allow"


def judged(spark, urls, rules):
    pages = spark.createDataFrame([(i, u, None, "x", 1, "x", 1) for i, u in enumerate(urls)], PAGES).repartition(3)
    found = url_rules.judge_urls(pages, spark.createDataFrame(rules, RULES)).collect()
    assert len(found) == len(urls)
    return {r.page_id: tuple(r)[1:] for r in found}


def test_same_as_trying_all_rules(spark):
    rng = random.Random(3)
    labels, parts = ["a", "b", "ab", "org", "com"], ["", "x", "xy", "x/", "y/x", "é"]
    made = {(".".join(rng.choices(labels, k=rng.randint(1, 3))), rng.choice(["", "/"]) + rng.choice(parts)) for _ in range(60)}
    rules = [(host, path, rng.choice(["allow", "block"])) for host, path in sorted(made)]
    urls = [f"http://{'.'.join(rng.choices(labels, k=rng.randint(1, 4)))}/{rng.choice(parts)}{rng.choice(parts)}{rng.choice(['', '?q=/x', '#x'])}"
            for _ in range(400)]
    assert judged(spark, urls, rules) == {i: longest_rule(u, rules) for i, u in enumerate(urls)}


def test_odd_urls(spark):
    urls = [None, "", "no scheme/org/", "http://", "http://org", "HTTP://WWW.Example.ORG/es/1", "x://org?a/b", "x://org.evil/",
            "x://notorg/", "x://a.org//y://com/fr/", "x://org/" + "long/" * 20_000, "x://org:80/", "x://.org/", "x://org/\n?"] * 2
    found = judged(spark, urls, url_rules.SITE_RULES)
    assert found == {i: longest_rule(u, url_rules.SITE_RULES) for i, u in enumerate(urls)}
    assert found[5] == ("www.example.org", "/es/1", "example.org/es/", "block")


def test_equal_rules_block_and_tables_may_be_empty(spark):
    rules = [("org", "/", "block"), ("org", "/", "allow")]
    assert judged(spark, ["x://org/"], rules)[0][3] == "block"
    assert judged(spark, ["x://org/"], [])[0][2:] == (None, "allow")
    assert judged(spark, [], rules) == {}
