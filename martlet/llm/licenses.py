"""Finding licence notices in documents and naming their family, with Spark's own functions and models only.

Neighbouring lines with a letter or digit are a paragraph, so a notice may be wrapped and carry comment signs. Paragraphs
are read in overlapping windows of words. A multinomial logistic regression over hashed word one-, two- and three-grams
names the family of each window, or takes it for other text. It is trained on usual notices, bare and inside passages of the
corpus, against the same passages without a notice and with notices of licences that have no family here. Its certainty
threshold is calibrated on passages and licences held out from training: no more than the allowed share of them may pass.
A prediction only counts when the window also holds most of the word pairs that set a notice or name of the predicted
family apart from all other families.

The result has a row per paragraph and family, so licences named in different windows have a row each. Every paragraph is
searched for that wording; the model only reads those that have enough of it for a prediction to count. Null and empty texts have no paragraphs. Paragraphs are numbered from 0. A
row that repeats another's id and text adds nothing. Licences without a family come out as no notice.
"""

from __future__ import annotations

from functools import reduce
from itertools import chain, cycle, islice
from math import ceil

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Names of licences by family.
NAMES = {
    "mit": ("MIT License", "MIT License (MIT)", "MIT-License"),
    "apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache-2.0"),
    "gpl": ("GNU General Public License", "GPL version 3", "GPL-3.0", "GPL-2.0", "GPLv3", "GPLv2"),
    "lgpl": ("GNU Lesser General Public License", "LGPL-2.1", "LGPL-3.0", "LGPLv3"),
    "agpl": ("GNU Affero General Public License", "AGPL-3.0", "AGPLv3"),
    "bsd": ("BSD License", "BSD 3-Clause License", "BSD 2-Clause License"),
    "mpl-2.0": ("Mozilla Public License, v. 2.0", "Mozilla Public License 2.0", "MPL-2.0"),
    "cc-by": ("CC BY 4.0", "CC BY 3.0", "Creative Commons Attribution 4.0", "Creative Commons Attribution License"),
    "cc-by-sa": ("CC BY-SA 4.0", "CC BY-SA 3.0", "Creative Commons Attribution-ShareAlike"),
    "cc-by-nc": ("CC BY-NC 4.0", "CC BY-NC 3.0", "Creative Commons Attribution-NonCommercial"),
    "cc0": ("CC0 1.0", "Creative Commons Zero"),
}
# Licence texts that do not name their family, or not at once.
NOTICES = {
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction",
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met",
    ),
    "cc0": (
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work",
    ),
}
# Licences without a family: the first ones train the class of other text, the others calibrate it.
OTHER_NAMES = ("Eclipse Public License 2.0", "zlib License", "CC BY-ND 4.0", "Artistic License 2.0", "Microsoft Public License")
HELD_OUT_NAMES = ("European Union Public Licence 1.2", "Boost Software License, Version 1.0", "ISC License", "Open Font License 1.1")
# Ways to put a work under a licence.
GRANTS = (
    "This project is licensed under the terms of the {}.",
    "Distributed under the {}. See the file LICENSE for more information.",
    "Except where otherwise noted, content on this site is licensed under {}.",
    "You can redistribute it and/or modify it under the terms of the {} as published by its steward.",
    "The source code is released under the {} (the \"License\"); you may not use this file except in compliance with it.",
    "SPDX-License-Identifier: {}",
    "License: {}",
    "Available under license, the {}.",
)
# Sentences that speak of licences or permission without granting any; every other one calibrates.
OTHER_TEXT = (
    "He lost his driving license on the way to work.",
    "She is a licensed doctor in the state of Oregon.",
    "The committee gave permission to build a public library.",
    "All rights reserved.",
    "Copyright 2020 by the authors.",
    "The warranty of the car ends next year.",
    "The general public was not allowed to see the work under the old law.",
    "You need a license to use this kind of software at home.",
)
UNKNOWN = "unknown"
# Passages with one of these are no examples of other text; every notice and every grant of a named licence has one.
CUES = ("licens", "licenc", "permission", "permitted", "redistribut", "copyright", "commons", "cc by", "cc\nby", "cc-by", "cc0", "gpl")
# Few enough that the corpus fills them all: Spark stores coefficients with gaps sparsely and then predicts far more slowly.
FEATURES = 1 << 14
# Words of a window, and how many the next one shares with it.
WINDOW, OVERLAP = 32, 16
# Passages of the corpus that serve as examples of other text, and their length.
SAMPLE_PASSAGES, PASSAGE_CHARS = 400, 1000
FALSE_SHARE = 0.001
# No family counts below this probability, however few held-out texts pass; with a dozen classes chance gives 0.08.
MIN_PROBABILITY = 0.2
MIN_SHARED_PAIRS = 0.7


def _has_cue(text: Column) -> Column:
    # The array makes Spark lower-case the text once, not once per cue.
    return F.exists(F.array(F.lower(text)), lambda lower: reduce(Column.__or__, [F.contains(lower, F.lit(cue)) for cue in CUES]))


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), "[^\\p{L}\\p{N}]+"), "")


def _windows(words: Column) -> Column:
    """Overlapping windows (start, words) that cover all of ``words``; a run of up to ``OVERLAP`` words is whole in one."""
    starts = F.sequence(F.lit(0), F.greatest(F.size(words) - OVERLAP - 1, F.lit(0)), F.lit(WINDOW - OVERLAP))
    return F.transform(starts, lambda i: F.struct(i.alias("start"), F.slice(words, i + 1, WINDOW).alias("words")))


def _grams(words: str, n: int) -> Column:
    """The runs of ``n`` words, joined by spaces."""
    return F.slice(F.transform(words, lambda w, i: F.concat_ws(" ", *[F.get(words, i + k) for k in range(n)])),
                   1, F.greatest(F.size(words) - (n - 1), F.lit(0)))


def _features(windows: DataFrame) -> DataFrame:
    """Add the word ``pairs`` and the hashed ``features`` of the ``words`` column."""
    grams = windows.withColumn("pairs", _grams("words", 2)).withColumn("grams", F.concat("words", "pairs", _grams("words", 3)))
    return HashingTF(numFeatures=FEATURES, binary=True, inputCol="grams", outputCol="features").transform(grams)


def _pairs(notice: str) -> set[str]:
    """The word pairs of a notice or name; a name of one word is its own pair."""
    words = "".join(c if c.isalnum() else " " for c in notice.lower()).split()
    return {f"{a} {b}" for a, b in zip(words, words[1:])} or set(words)


def distinctive_pairs() -> dict[str, list[list[str]]]:
    """By family, the word pairs of each of its names and notices that no other family's have."""
    known = {family: [_pairs(t) for t in (*names, *NOTICES.get(family, ()))] for family, names in NAMES.items()}
    others = {family: set().union(*(p for f, all_pairs in known.items() if f != family for p in all_pairs),
                                  *map(_pairs, OTHER_NAMES)) for family in known}
    return {family: [sorted(p - others[family]) for p in all_pairs if p - others[family]] for family, all_pairs in known.items()}


def _may_count(text: Column) -> Column:
    """Whether ``text`` can hold ``MIN_SHARED_PAIRS`` of any wording; false only if no window of it can.

    A wording of n pairs may lack some of them, but not all of any larger set, so the longest such pairs are looked for.
    """
    needed = set()
    for pairs in chain.from_iterable(distinctive_pairs().values()):
        may_lack = len(pairs) - ceil(MIN_SHARED_PAIRS * len(pairs))
        needed.update(sorted(pairs, key=len, reverse=True)[:may_lack + 1])
    wanted = "|".join(pair.replace(" ", "[^\\p{L}\\p{N}]+") for pair in sorted(needed))
    return F.rlike(F.lower(text), F.lit(f"(?<![\\p{{L}}\\p{{N}}])(?:{wanted})(?![\\p{{L}}\\p{{N}}])"))


def _passages(docs: DataFrame, text: str, count: int) -> DataFrame:
    """The ``words`` of windows from up to ``count`` documents, the same ones on every run, without any cue."""
    body = F.col(text)
    first = F.pmod(F.xxhash64(body), F.greatest(F.length(body) - PASSAGE_CHARS, F.lit(1))).cast("int") + 1
    passages = docs.where(body.isNotNull()).select(
        F.xxhash64(body).alias("rank"), F.substring(body, first, F.lit(PASSAGE_CHARS)).alias("passage")).orderBy(
        "rank", "passage").limit(count)
    return passages.where(~_has_cue(F.col("passage"))).select(
        (F.pmod("rank", F.lit(2)) == 0).alias("held_out"), F.explode(_windows(_words(F.col("passage")))).alias("w")).select(
        "held_out", "w.words").where(F.size("words") > 0)


def _examples(spark: SparkSession, passages: DataFrame, phrases: list[tuple[str, str]]) -> DataFrame:
    """``words`` and ``family`` of the phrases alone, of the passages alone, and of every passage around one phrase."""
    rows = spark.createDataFrame(phrases, "phrase string, family string").select(_words(F.col("phrase")).alias("words"), "family")
    alone = rows.select(F.explode(_windows(F.col("words"))).alias("w"), "family").select("w.words", "family")
    table = F.array(*[F.struct(F.lit(p).alias("phrase"), F.lit(f).alias("family")) for p, f in phrases])
    dealt = passages.select("words", F.get(table, F.pmod(F.xxhash64("words"), F.lit(len(phrases))).cast("int")).alias("dealt"))
    before = F.pmod(F.hash("words"), F.lit(OVERLAP))
    around = dealt.select(F.slice(F.concat(F.slice("words", F.lit(1), before), _words(F.col("dealt.phrase")), F.slice(
        "words", before + 1, F.lit(WINDOW))), 1, WINDOW).alias("words"), "dealt.family")
    return alone.unionByName(around).unionByName(passages.select("words", F.lit(UNKNOWN).alias("family")))


class LicenseScanner:
    """A trained model and its calibrated threshold."""

    def __init__(self, model: LogisticRegressionModel, threshold: float):
        self.model, self.threshold = model, threshold
        self.families = list(NAMES)

    @classmethod
    def train(cls, spark: SparkSession, docs: DataFrame, text: str = "text", sample_passages: int = SAMPLE_PASSAGES,
              false_share: float = FALSE_SHARE) -> LicenseScanner:
        """Fit and calibrate on the notices and on passages from up to ``sample_passages`` documents."""
        passages = _passages(docs, text, sample_passages).persist()
        wordings = {family: [grant.format(name) for name in names for grant in GRANTS] + [*NOTICES.get(family, ())] * len(GRANTS)
                    for family, names in NAMES.items()}
        # Every family has equally many examples, whatever the number of its names.
        known = [(text, family) for family, texts in wordings.items()
                 for text in islice(cycle(texts), max(map(len, wordings.values())))]
        other = [(grant.format(name), UNKNOWN) for name in OTHER_NAMES for grant in GRANTS] + [(t, UNKNOWN) for t in OTHER_TEXT[::2]]
        number = F.array_position(F.array(*map(F.lit, [*NAMES, UNKNOWN])), F.col("family")).cast("double") - 1
        train = _features(_examples(spark, passages.where("not held_out"), known + other).withColumn("label", number))
        model = LogisticRegression(maxIter=25, regParam=0.0003, labelCol="label", featuresCol="features").fit(
            train.select("label", "features").coalesce(1))
        scanner = cls(model, 0.0)
        held_out = [(grant.format(name), UNKNOWN) for name in HELD_OUT_NAMES for grant in GRANTS] + [
            (t, UNKNOWN) for t in OTHER_TEXT[1::2]]
        judged = scanner._judge(_examples(spark, passages.where("held_out"), held_out).select("words"))
        passing = F.when(F.col("shared_pairs") >= MIN_SHARED_PAIRS, F.col("probability")).otherwise(0.0)
        scanner.threshold = max(MIN_PROBABILITY, judged.agg(F.percentile(passing, F.lit(1 - false_share))).first()[0])
        passages.unpersist()
        return scanner

    def _judge(self, windows: DataFrame) -> DataFrame:
        """Add the most probable family, its probability and how much of its distinctive wording the window holds."""
        surest = F.array_max(F.transform(vector_to_array("probability"), lambda p, i: F.when(
            i < len(self.families), F.struct(p.alias("probability"), i.alias("number")))))
        # Exploding one element keeps Spark from running the model again wherever a later filter or column needs its result.
        scored = self.model.transform(_features(windows)).select(*windows.columns, F.explode(F.array(F.struct(
            F.concat("words", "pairs").alias("pairs"), surest.alias("surest")))).alias("scored"))
        named = scored.select(*windows.columns, "scored.pairs", "scored.surest.probability", F.get(
            F.array(*map(F.lit, self.families)), F.col("scored.surest.number")).alias("family"))
        wording = distinctive_pairs()
        shared = reduce(lambda rest, family: F.when(F.col("family") == family, F.greatest(F.lit(0.0), *[
            F.size(F.array_intersect("pairs", F.array(*map(F.lit, pairs)))) / F.lit(len(pairs)) for pairs in wording[family]
        ])).otherwise(rest), wording, F.lit(0.0))
        return named.withColumn("shared_pairs", shared).drop("pairs")

    def scan(self, docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
        """doc_id, paragraph, family, probability, shared_pairs and first_word (of the surest window) of every notice."""
        # Whatever stands between two line ends without a letter or digit parts paragraphs.
        paragraphs = docs.where(_may_count(F.col(text))).select(F.col(doc_id).alias("doc_id"), F.posexplode(
            F.split(text, "\\n[^\\p{L}\\p{N}]*\\n")).alias("paragraph", "body")).where(_may_count(F.col("body")))
        windows = paragraphs.select("doc_id", "paragraph", F.xxhash64("body").alias("body_hash"), F.explode(
            _windows(_words(F.col("body")))).alias("w")).select("doc_id", "paragraph", "body_hash", "w.start", "w.words")
        found = self._judge(windows).where((F.col("probability") >= self.threshold) & (F.col("shared_pairs") >= MIN_SHARED_PAIRS))
        surest = F.max(F.struct("probability", "shared_pairs", (-F.col("start")).alias("before"))).alias("surest")
        return found.groupBy("doc_id", "paragraph", "body_hash", "family").agg(surest).select(
            "doc_id", "paragraph", "family", "surest.probability", "surest.shared_pairs", (-F.col("surest.before")).alias("first_word"))
