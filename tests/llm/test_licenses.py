"""Licence notices: held-out wording is named right, and text that only speaks of licences is left alone."""

import pytest

from martlet.llm.licenses import CUES, GRANTS, MIN_PROBABILITY, NAMES, NOTICES, LicenseScanner

# Notices and sentences made up for the test; none is in the tables that the scanner is trained on.
HELD_OUT = [
    ("mit", "The code is released under the MIT License."),
    ("apache-2.0", "This file is licensed under the Apache License, Version 2.0."),
    ("gpl", "This work is licensed under the GNU General Public License, version 3 or later."),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0."),
    ("cc-by-nc", "Licensed under CC\nBY-NC 4.0."),
    ("cc-by", "This text is licensed under CC BY 4.0."),
    ("gpl", "# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General\n"
            "# Public License as published by the Free Software Foundation, either\n# version 3 of the License, or any later version."),
    ("agpl", "You can redistribute it under the terms of the GNU Affero General Public License, version 3."),
    ("mit", "/* Permission is hereby granted, free of charge, to any person obtaining\n * a copy of this software and associated"
            "\n * documentation files (the \"Software\"), to deal in the Software\n * without restriction */"),
    (None, "Licensed under the Mulan Permissive Software License, Version 2."),
    (None, "My driving license expires in May and the copyright office is closed."),
    (None, "Nobody gave permission to enter the garden at night."),
    (None, ""),
]
WALK = "\n".join(f"the {w} walks over a green hill with his old dog" for w in "farmer sailor miller baker smith".split())
SCHEMA = "doc_id long, text string, probability double, family string"


@pytest.fixture(scope="module")
def scanner(spark):
    docs = spark.range(60).selectExpr("id as doc_id", f"concat('{WALK.replace(chr(10), ' ')} ', id) as text")
    return LicenseScanner.train(spark, docs)


def test_held_out_notices(spark, scanner):
    """Each notice is found once, whether it is a paragraph of its own or the end of a long one."""
    rows = [(i, f"{WALK}\n \n{notice}\n", 0.5, "x") for i, (_, notice) in enumerate(HELD_OUT)]
    rows += [(100 + i, f"{WALK}\n{notice}\n{WALK}", 0.5, "x") for i, (_, notice) in enumerate(HELD_OUT)]
    found = sorted((r["doc_id"], r["paragraph"], r["family"]) for r in scanner.scan(spark.createDataFrame(rows, SCHEMA)).collect())
    alone = [(i, 1, family) for i, (family, _) in enumerate(HELD_OUT) if family]
    assert found == alone + [(100 + i, 0, family) for i, _, family in alone]


def test_odd_rows(spark, scanner):
    """Nulls and empty texts have no notice, repeated rows count once, and two paragraphs give two notices."""
    two = "Released under the MIT License.\n\n\nThe data is licensed under CC BY-SA 4.0."
    rows = [(1, None, 0.5, "x"), (2, "", 0.5, "x"), (None, two, 0.5, "x"), (3, two, 0.5, "x"), (3, two, 0.5, "x")]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = sorted(((r["doc_id"] or 0), r["paragraph"], r["family"]) for r in scanner.scan(docs).collect())
    assert found == [(i, p, f) for i in (0, 3) for p, f in ((0, "mit"), (1, "cc-by-sa"))]
    assert scanner.scan(docs.limit(0)).count() == 0


def test_every_paragraph_is_searched(spark, scanner):
    """Names count without any word like licence beside them, and so do names of one word."""
    rows = [(1, f"{WALK}\n\nThe code is released under MPL-2.0.", 0.5, "x"), (2, "The source code is released under the GPLv3.", 0.5, "x")]
    found = sorted((r["doc_id"], r["paragraph"], r["family"]) for r in scanner.scan(spark.createDataFrame(rows, SCHEMA)).collect())
    assert found == [(1, 1, "mpl-2.0"), (2, 0, "gpl")]


def test_training_without_documents(spark):
    assert LicenseScanner.train(spark, spark.createDataFrame([], SCHEMA)).threshold >= MIN_PROBABILITY


def test_every_notice_has_a_cue():
    texts = [t for notices in NOTICES.values() for t in notices] + [g.format(n) for g in GRANTS for names in NAMES.values() for n in names]
    missed = [t for t in texts if not any(cue in t.lower() for cue in CUES)]
    assert not missed
