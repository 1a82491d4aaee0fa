"""URL filter: explicit site rules first, then a weighted vocabulary searched by an Aho-Corasick automaton.

A URL is rejected on one strict term or on several distinct soft terms. A term counts only where no letter or digit
touches it, so "bet" does not hit "alphabet". A null URL, or one without "://", has an empty host and path and fits no
rule; a null URL has no terms and is allowed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from urllib.parse import unquote

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Terms that reject a URL alone.
STRICT_TERMS = ("porn", "porno", "xxx", "hentai", "camgirls", "escorts", "casino", "viagra", "cialis", "warez")
# Terms that reject a URL only in company.
SOFT_TERMS = ("adult", "sex", "nude", "webcam", "dating", "bet", "betting", "poker", "jackpot", "pills", "pharmacy",
              "loan", "crack", "keygen", "torrent", "spam", "farm", "clickbait", "replica", "cheap")
SOFT_LIMIT = 2

# Site rules: host and path prefix with the verdict they force.
SITE_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty where it is null or has no "://"."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), "(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), _UPPER, _LOWER)
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule whose host is ``host`` or a parent domain and whose path starts ``path``; null if none fits.

    Of rules of one length, the one with the longer host wins.
    """
    ordered = sorted(rules, key=lambda r: (-len(r), -r.index("/"), r))
    tests = []
    for rule in ordered:
        site, slash, folder = rule.partition("/")
        fits = (host == site) | host.endswith("." + site)
        tests.append(F.when(fits & path.startswith(slash + folder), F.lit(rule)))
    return F.coalesce(*tests, F.lit(None).cast("string"))


def count_terms(strict: tuple[str, ...], soft: tuple[str, ...]):
    """A Spark function from a URL to its strict hits, soft hits and distinct soft terms."""

    @F.pandas_udf("strict_hits int, soft_hits int, soft_terms int")
    def hits(urls: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        import ahocorasick

        automaton = ahocorasick.Automaton()
        for term in {*strict, *soft}:
            automaton.add_word(term, term)
        automaton.make_automaton()
        strict_set = set(strict)

        def count(url: str | None) -> tuple[int, int, int]:
            if not url:
                return 0, 0, 0
            text = unquote(url).lower()
            found = [term for end, term in automaton.iter(text)
                     if not text[end + 1:end + 2].isalnum()
                     and (end < len(term) or not text[end - len(term)].isalnum())]
            weak = [t for t in found if t not in strict_set]
            return len(found) - len(weak), len(weak), len(set(weak))

        for batch in urls:
            yield pd.DataFrame([count(u) for u in batch], columns=["strict_hits", "soft_hits", "soft_terms"])

    return hits


def judge_urls(pages: DataFrame, rules: dict[str, str] | None = None, strict: tuple[str, ...] = STRICT_TERMS,
               soft: tuple[str, ...] = SOFT_TERMS, soft_limit: int = SOFT_LIMIT, url: str = "url",
               page_id: str = "page_id") -> DataFrame:
    """One row per page: id, host, path, the site rule that fits (or null), the verdict, and the term counts.

    ``rules`` and the two vocabularies are short lists kept by hand; they travel with the plan.
    """
    rules = SITE_RULES if rules is None else rules
    host, path = url_parts(F.col(url))
    parts = pages.select(F.col(page_id).alias("page_id"), host.alias("host"), path.alias("path"),
                         count_terms(strict, soft)(F.col(url)).alias("hits"))
    ruled = parts.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    bad = (F.col("hits.strict_hits") > 0) | (F.col("hits.soft_terms") >= soft_limit)
    forced = reduce(lambda rest, r: F.when(F.col("rule") == r, F.lit(rules[r])).otherwise(rest), rules,
                    F.lit(None).cast("string"))
    return ruled.select("page_id", "host", "path", "rule",
                        F.coalesce(forced, F.when(bad, "block").otherwise("allow")).alias("verdict"), "hits.*")
