"""URL rules against a plain loop over all rules."""

from __future__ import annotations

import itertools

from ledgerlake.llm.url_rules import RULES, judge_urls

RULE_SCHEMA = "verdict string, host string, path string"


def plain(url, rules, otherwise="allow"):
    _, found, rest = (url or "").partition("://")
    cut = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
    host, path = rest[:cut], rest[cut:]
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host) if found else ""
    path = path[: min((path.find(c) for c in "?#" if c in path), default=len(path))]
    fits = [
        (len(h + p), h.count("."), h + p, v)
        for v, h, p in rules
        if (host == h or host.endswith("." + h)) and path.startswith(p)
    ]
    return (host, path, *(max(fits)[2:] if fits else (None, otherwise)))


def judged(spark, urls, rules):
    rows = [(i, u, "clash") for i, u in enumerate(urls)]
    got = judge_urls(
        spark.createDataFrame(rows, "page_id long, url string, rule string"), spark.createDataFrame(rules, RULE_SCHEMA)
    )
    assert got.columns == ["page_id", "host", "path", "rule", "verdict"]
    return [tuple(r)[1:] for r in sorted(got.collect())]


def test_same_as_checking_every_rule(spark):
    hosts = ["com", "Example.COM", "www.example.com", "a.www.example.com", "notexample.com", "x.net", "net", "é.net", ".com", "example.com:80"]
    paths = ["", "/", "/en", "/en/", "/en/a/b?x=/fr/", "/fr/#://", "/es/" + "d/" * 3000, "?a", "#/en/"]
    urls = [f"https://{h}{p}" for h, p in itertools.product(hosts, paths)]
    urls += [None, "", "no scheme.com/en/", "://com/", "http://a\nb.com/en/\nx", "x://", "http://example.com/en/://net/fr/"]
    assert judged(spark, urls, RULES) == [plain(u, RULES) for u in urls]


def test_paths_that_end_inside_a_segment_and_ties(spark):
    rules = [("block", "a.com", "/xy"), ("allow", "com", "/xyz/"), ("block", "com", "/xyzq"), ("allow", None, "/")]
    urls = ["http://a.com/xyz/1", "http://a.com/xyzq", "http://b.com/xyzq1", "http://b.com/xy"]
    assert judged(spark, urls, rules) == [plain(u, rules[:3]) for u in urls]


def test_repeated_null_and_missing_rows(spark):
    rules = spark.createDataFrame(RULES, RULE_SCHEMA)
    pages = spark.createDataFrame([(1, "http://a.com/"), (1, "http://a.com/"), (None, None)], "page_id long, url string")
    assert judge_urls(pages, rules).count() == 3
    assert judge_urls(pages.limit(0), rules).count() == 0
    assert {r.verdict for r in judge_urls(pages, rules.limit(0), otherwise="block").collect()} == {"block"}
