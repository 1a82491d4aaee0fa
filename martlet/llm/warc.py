"""Writing web pages as WARC archives and reading chosen records back through an index.

Every task writes one archive of gzip members, a member per record, and returns the index rows of its records: archive,
offset, length, URL and payload digest. Only archives of tasks that succeeded are named in the index, so a repeated task
does no harm. Reading starts from the index: chosen records are dealt out by archive stretches, sorted, and neighbouring
byte ranges are fetched in one read.

Of pages with equal payloads of at least ``MIN_REVISIT_BYTES``, the smallest page_id is archived in full as a response and
the others as revisits of it; rows that repeat that id are responses too. A null html is an empty payload, a null URL is
written as "urn:none".
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm.common import attach_facts, staged
from martlet.session import new_work_dir

MIN_REVISIT_BYTES = 100
# Ranges closer than this are fetched in one read, of at most READ_BYTES.
READ_GAP, READ_BYTES = 64 * 1024, 8 * 1024 * 1024
# Archive bytes whose records one reading task group takes.
STRETCH_BYTES = 64 * 1024 * 1024

_INDEX = ("archive string, offset bigint, length bigint, page_id bigint, url string, payload_digest string, "
          "record_type string, refers_to bigint")


def plan_records(pages: DataFrame) -> DataFrame:
    """page_id, url, payload, its digest and the page it revisits (null for responses)."""
    payload = F.coalesce(F.encode(F.col("html"), "UTF-8"), F.lit(b""))
    rows = pages.select(F.col("page_id").cast("bigint").alias("page_id"), "url", payload.alias("payload"),
                        F.sha2(payload, 256).alias("digest"))
    firsts = (rows.where(F.octet_length("payload") >= MIN_REVISIT_BYTES).groupBy("digest")
              .agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("copies")).where("copies > 1"))
    return attach_facts(rows, firsts, ["digest"], "copies", F.col("page_id")).select(
        "page_id", "url", "payload", "digest", F.when(F.col("first_id") != F.col("page_id"), F.col("first_id")).alias("refers_to"))


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC record; a revisit keeps the HTTP head of its page and leaves the payload out."""
    kind = "response" if refers_to is None else "revisit"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http + payload if refers_to is None else http
    head = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{page_id}>",
            f"WARC-Target-URI: {' '.join((url or 'urn:none').split())}", "Content-Type: application/http; msgtype=response",
            f"WARC-Payload-Digest: sha256:{digest}", f"Content-Length: {len(body)}"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def write_archives(spark: SparkSession, pages: DataFrame, folder: str) -> DataFrame:
    """Write every page below ``folder`` (a path all executors share) and return the stored index."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = pafs.FileSystem.from_uri(folder)
        out, offset, archive = None, 0, f"{root}/{uuid.uuid4().hex}.warc.gz"
        for batch in batches:
            rows = []
            for page_id, url, payload, digest, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None:
                    store.create_dir(root)
                    out = store.open_output_stream(archive, compression=None)
                member = gzip.compress(_record(page_id, url, payload, digest, refers_to), 1, mtime=0)
                out.write(member)
                rows.append((archive, offset, len(member), page_id, url, digest,
                             "response" if refers_to is None else "revisit", refers_to))
                offset += len(member)
            if rows:
                kinds = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)],
                                                 [f.split()[0] for f in _INDEX.split(", ")])
        if out is not None:
            out.close()

    return staged(spark, plan_records(pages).mapInArrow(write, _INDEX), "warc-index")


def _ranges(rows: list[tuple[int, int]]) -> Iterator[tuple[int, int, list[tuple[int, int]]]]:
    """Group sorted (offset, length) rows into reads of nearby bytes: first byte, end, and their rows."""
    group: list[tuple[int, int]] = []
    for row in rows:
        if group and (row[0] - sum(group[-1]) > READ_GAP or sum(row) - group[0][0] > READ_BYTES):
            yield group[0][0], sum(group[-1]), group
            group = []
        group.append(row)
    if group:
        yield group[0][0], sum(group[-1]), group


def parse_record(member: bytes) -> tuple[int | None, int, str, str, int | None, bytes]:
    """page_id, payload bytes, payload digest, record type, refers_to and the payload held by one gzip member."""
    head, _, rest = gzip.decompress(member).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda urn: None if urn is None or urn == "<urn:page:None>" else int(urn[len("<urn:page:"):-1])
    kind, digest = fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha256:")
    if kind == "response" and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"damaged payload of {fields['WARC-Record-ID']}")
    size = int(http.rpartition(b"Content-Length: ")[2])
    return number(fields["WARC-Record-ID"]), size, digest, kind, number(fields.get("WARC-Refers-To")), payload


def read_records(chosen: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """The records that ``chosen`` rows of the index name, read from their archives and checked against their digests."""
    schema = ("page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"
              + ", payload binary" * with_payload)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = pafs.FileSystem.from_uri(folder)
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()][:5 + with_payload]
        for batch in batches:
            archives: dict[str, list[tuple[int, int]]] = {}
            for archive, *place in zip(*(c.to_pylist() for c in batch.columns)):
                archives.setdefault(archive, []).append(tuple(place))
            for archive, rows in archives.items():
                with store.open_input_file(archive) as file:
                    for start, end, members in _ranges(rows):
                        data = file.read_at(end - start, start)
                        found = [parse_record(data[o - start:o - start + n])[:5 + with_payload] for o, n in members]
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), kinds)],
                                                         [f.split()[0] for f in schema.split(", ")])

    places = chosen.select("archive", "offset", "length")
    stretch = F.floor(F.col("offset") / STRETCH_BYTES)
    return (places.repartition("archive", stretch).sortWithinPartitions("archive", "offset").mapInArrow(read, schema))


def archive_and_read(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """Archive all pages below the shared work folder, then read every record back."""
    folder = new_work_dir(spark, "warc")
    return read_records(write_archives(spark, pages, folder), folder, with_payload=False)
