"""URL verdicts against a plain Python reading of the rules."""

import re

from martlet.llm.url_filter import SITE_RULES, judge_urls

# URLs made up for the test.
URLS = [
    None, "", "no scheme", "http://A.Example.NET/en/x", "http://example.net/en", "https://shop.net", "https://shop.net/",
    "http://x.example.com/de/1?q=/fr/", "http://y.org/fr/#a", "http://y.org/fr", "http://notexample.com/de/", "ftp://ÄB.org?x",
    "https://a.com/casino", "https://a.com/casinos", "https://free-bet.com/poker", "https://alphabet.com/bet/bet",
    "https://a.com/%62et-pills", "http://a.com/x\n/y", "://host/p", "http://u://v.net/",
]


def expected(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.match(r"[^/?#]*", rest).group()
    path = re.match(r"[^?#]*", rest[len(host):]).group()
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = [r for r in SITE_RULES if (("." + host).endswith("." + r.split("/")[0]) and path.startswith(r[r.index("/"):]))]
    return host, path, max(fits, key=len, default=None)


def test_parts_and_rules(spark):
    rows = [(i, u, "x") for i, u in enumerate(URLS)]
    got = {r["page_id"]: r for r in judge_urls(spark.createDataFrame(rows, "page_id long, url string, host string")).collect()}
    assert len(got) == len(URLS)
    for i, url in enumerate(URLS):
        row = got[i]
        assert (row["host"], row["path"], row["rule"]) == expected(url), url
        if row["rule"]:
            assert row["verdict"] == SITE_RULES[row["rule"]]


def test_vocabulary_needs_boundaries_and_several_soft_terms(spark):
    verdicts = {"https://a.com/casino": "block", "https://a.com/casinos": "allow", "https://free-bet.com/poker": "block",
                "https://alphabet.com/bet/bet": "allow", "https://a.com/%62et-pills": "block", "https://a.com/bet": "allow"}
    rows = spark.createDataFrame(list(enumerate(verdicts)), "page_id long, url string")
    assert {u: r["verdict"] for u, r in zip(verdicts, judge_urls(rows).orderBy("page_id").collect())} == verdicts


def test_empty_table(spark):
    assert judge_urls(spark.createDataFrame([], "page_id long, url string")).count() == 0
