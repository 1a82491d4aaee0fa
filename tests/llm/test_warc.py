"""WARC archives: every page comes back whole through the index, alone or with its neighbours."""

import gzip
import hashlib

from martlet.llm import warc
from martlet.session import new_work_dir

# Pages made up for the test.
PAGES = [(3, "http://a/x", "é" * 80), (1, "http://b/\r\nInjected: y", "é" * 80), (2, None, None), (4, "u", ""), (5, "u", "short"),
         (6, "u", "short"), (7, "u", "b\r\n\r\nc" * 40), (8, "u", "z" * 300_000), (8, "u", "z" * 300_000), (9, "u", "z" * 300_000)]


def test_round_trip(spark):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").repartition(3)
    folder = new_work_dir(spark, "warc-test")
    index = warc.write_archives(spark, pages, folder)
    got = sorted(map(tuple, warc.read_records(index, folder).drop("payload").collect()), key=str)
    want = []
    for page_id, _, html in PAGES:
        body = (html or "").encode()
        first = min(p for p, _, h in PAGES if (h or "") == (html or "")) if len(body) >= 100 else page_id
        want.append((page_id, len(body), hashlib.sha256(body).hexdigest(), "response" if first == page_id else "revisit",
                     None if first == page_id else first))
    assert got == sorted(want, key=str)
    chosen = warc.read_records(index.where("page_id = 7"), folder).collect()
    assert [bytes(r["payload"]).decode() for r in chosen] == ["b\r\n\r\nc" * 40]
    assert warc.archive_and_read(spark, pages.limit(0)).count() == 0


def test_ranges_coalesce_only_near_records():
    far = warc.READ_GAP * 3
    assert [(a, b) for a, b, _ in warc._ranges([(0, 10), (10, 5), (40, 5), (far, 7)])] == [(0, 45), (far, far + 7)]


def test_archives_are_readable_gzip():
    member = warc._record(1, "http://a", b"body", hashlib.sha256(b"body").hexdigest(), None)
    assert warc.parse_record(gzip.compress(member))[-1] == b"body"
