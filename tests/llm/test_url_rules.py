"""URL rules against trying every rule on every URL."""

from __future__ import annotations

import random
import re

import pytest

from tillpoint.llm.url_rules import SPAM_WORDS, judge_urls

PAGES = "page_id bigint, url string, host string, rule string, `range` string"


def parts(url: str | None) -> tuple[str, str]:
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    return (re.sub("[A-Z]", lambda m: m[0].lower(), found[1]), found[2]) if found else ("", "")


def verdict(url, rules):
    host, path = parts(url)
    fits = [(len(h + p), len(h), h + p, v) for h, p, v in rules if (not h or host == h or host.endswith("." + h)) and path.startswith(p)]
    if fits:
        return host, path, *max(fits)[2:]
    return host, path, None, "block" if set(re.split("[.-]", host)) & set(SPAM_WORDS) else "allow"


def made_up_urls(seed: int, count: int) -> list[str | None]:
    r = random.Random(seed)
    host = lambda: ".".join(r.choice(["a", "b", "net", "org", "cheap-pills", "É", ""]) for _ in range(r.randint(1, 5)))
    path = lambda: "".join(r.choice(["/", "/en", "/fr/", "x", "é"]) for _ in range(r.randint(0, 4)))
    odd = [None, "", "no scheme/at/all", "http://", "://net/", "http://NET/EN/?q=1#x", "x://a.net?b", "http://a://b.net/en/", "http://net.\n/en/", "http://a.net/" + "long/" * 50_000]
    return odd + [f"http://{host()}{path()}{r.choice(['', '?q=/en/', '#top'])}" for _ in range(count)]


def made_up_rules(seed: int, count: int) -> list[tuple]:
    r = random.Random(seed)
    name = lambda: ".".join(r.choice(["a", "b", "net", "org", "É"]) for _ in range(r.randint(1, 4)))
    return [(r.choice([name(), name(), ""]), r.choice(["/", "", "/en", "/en/", "/fr/x"]), r.choice(["allow", "block"])) for _ in range(count)]


@pytest.mark.parametrize(("rules", "ranges"), [(made_up_rules(1, 40), 8), (made_up_rules(2, 200), 40), ([("net", "/", "block"), ("net", "/en/", "allow")], 3)])
def test_equals_trying_every_rule(spark, rules, ranges):
    urls = made_up_urls(len(rules), 600) + ["http://www.a.net/en/1"] * 700
    pages = spark.createDataFrame([*((i, u, "x", "y", "z") for i, u in enumerate(urls)), (None, "http://a.net/", None, None, None), (3, urls[3], "x", "y", "z")], PAGES)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", ranges)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    best = {(h, p): max(v for a, b, v in rules if (a, b) == (h, p)) for h, p, _ in rules}
    merged = [(h, p, v) for (h, p), v in best.items()]
    key = lambda row: tuple(map(str, row))
    assert sorted((tuple(r) for r in got), key=key) == sorted(((r.page_id, *verdict(r.url, merged)) for r in pages.collect()), key=key)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "host string, path string, verdict string")
    assert judge_urls(spark.createDataFrame([], PAGES), none).count() == 0
    pages = spark.createDataFrame([(1, "http://casino.net/x", None, None, None)], PAGES)
    assert [tuple(r) for r in judge_urls(pages, none).collect()] == [(1, "casino.net", "/x", None, "block")]
    some = spark.createDataFrame([("net", "/", "block")], "host string, path string, verdict string")
    assert judge_urls(pages.limit(0), some).count() == 0
