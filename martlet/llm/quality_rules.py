"""Rule-based quality filter: a table of thresholds compiled into one Spark projection, without user functions.

Measures are taken over whole texts. A null text has no words and fails the base rules; a rule whose measure is
undefined (a share of zero words) counts as failed. Columns of the input other than the id and the text are ignored
by ``measure`` and kept by ``keep_good``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.llm.common import WHITE_SPACE

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is a that it for was on with as by this are be from or an at "
    "der die das und in den von zu mit ist ein eine nicht auf für "
    "le la les de des du et en un une que qui est pour dans sur au par "
    "el los las y se por con una para del"
).split()


@dataclass(frozen=True)
class Rule:
    """A document passes when ``low <= measure <= high``; a missing bound does not limit."""

    name: str
    measure: str
    low: float | None = None
    high: float | None = None


# Measures are SQL over the counts of ``measure``. The first two rules are the base rules.
BASE_RULES = (
    Rule("too_short", "n_words", low=50),
    Rule("repeated_phrases", "100 * n_repeat_words - 50 * n_words", high=0),
)
RULES = (
    Rule("word_length", "word_chars / n_words", low=2, high=9),
    Rule("symbols", "n_symbols / n_words", high=0.1),
    Rule("stop_words", "n_stop_words / n_words", low=0.04),
    Rule("repeated_lines", "n_dup_lines / n_lines", high=0.5),
)


def _repeat_words(words: str) -> Column:
    """How many words of the array column ``words`` stand in a window of three words that it has twice or more."""
    windows = F.slice(F.transform(words, lambda w, i: F.struct(
        F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)).alias("hash"), i.alias("at"))),
        1, F.greatest(F.size(words) - 2, F.lit(0)))
    return F.sort_array(windows).alias("windows")


def _covered(windows: str) -> Column:
    """Distinct word positions of equal windows; equal ones are neighbours in the sorted array."""
    follow = F.slice(windows, 2, F.greatest(F.size(windows), F.lit(1)))
    equal = F.filter(F.zip_with(windows, follow, lambda a, b: F.when(a["hash"] == b["hash"], F.array(
        a["at"], a["at"] + 1, a["at"] + 2, b["at"], b["at"] + 1, b["at"] + 2))), lambda x: x.isNotNull())
    return F.size(F.array_distinct(F.flatten(equal)))


def measure(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id and the counts that rules refer to."""
    body = F.coalesce(F.col(text), F.lit(""))
    stop_words = [form for w in STOP_WORDS for form in (w, w.capitalize())]
    has_word = "[^\\x20\\x09-\\x0D]"
    split = docs.select(
        F.col(doc_id).alias("doc_id"),
        F.array_remove(F.split(body, WHITE_SPACE), "").alias("words"),
        F.filter(F.split(body, "\n"), lambda line: line.rlike(has_word)).alias("lines"),
        (F.length(body) - F.length(F.regexp_replace(body, "[#*$%&|<>]", ""))).alias("n_symbols"))
    counted = split.select(
        "doc_id", F.size("words").alias("n_words"), F.length(F.array_join("words", "")).alias("word_chars"), "n_symbols",
        F.size("lines").alias("n_lines"), (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.size(F.filter("words", lambda w: w.isin(stop_words))).alias("n_stop_words"),
        _repeat_words("words"))
    return counted.select(
        "doc_id", *[F.col(c).cast("bigint").alias(c) for c in (
            "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_lines", "n_stop_words")],
        _covered("windows").cast("bigint").alias("n_repeat_words"))


def _failed(rule: Rule) -> Column:
    """Whether a document breaks ``rule``; an undefined measure breaks it."""
    # Shares of zero words are undefined, never an error.
    value = F.expr(rule.measure.replace(" / n_words", " / nullif(n_words, 0)").replace(" / n_lines", " / nullif(n_lines, 0)"))
    inside = F.lit(True)
    if rule.low is not None:
        inside = inside & (value >= rule.low)
    if rule.high is not None:
        inside = inside & (value <= rule.high)
    return ~F.coalesce(inside, F.lit(False))


def judge(measured: DataFrame, rules: tuple[Rule, ...] = RULES, base: tuple[Rule, ...] = BASE_RULES) -> DataFrame:
    """Add ``base_failed``, ``kept`` and ``failed_rules`` (the names of all broken rules)."""
    names = F.array_compact(F.array(*[F.when(_failed(r), F.lit(r.name)) for r in (*base, *rules)]))
    base_names = F.array(*[F.lit(r.name) for r in base])
    return measured.withColumn("failed_rules", names).select(
        *measured.columns, F.arrays_overlap("failed_rules", base_names).alias("base_failed"),
        (F.size("failed_rules") == 0).alias("kept"), "failed_rules")


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows of ``docs`` that pass every rule, with all their columns, judged in the same pass."""
    row = F.struct(*docs.columns).alias("doc_id")
    judged = judge(measure(docs.select(row, "text")), rules)
    # A filter on computed counts alone would be moved below them and split the text anew for every word.
    numbered = judged.withColumn("number", F.monotonically_increasing_id())
    return numbered.where("kept and number >= 0").select("doc_id.*")
