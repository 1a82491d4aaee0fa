"""Exact deduplication of an arriving batch against the immutable snapshots kept before it.

Texts are equal when they are identical after lower-casing A-Z; a null text counts as empty. Of equal texts the row
with the largest id stays (a null id is the smallest, and rows that repeat an id stay or go together).

Every snapshot keeps its distinct SHA-256 digests in hash buckets, each with a static binary-fuse filter. A new batch
is first grouped by digest within itself. The filters then screen its digests, and only the few that pass are joined
with the snapshot's buckets, where all 32 digest bytes and the text length must agree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm import fuse_filter
from martlet.llm.common import attach_facts, staged

# Digests a bucket holds on average: about 25 MB with their columns, and a filter of 0.3 MB.
BUCKET_DIGESTS = 250_000


def text_digests(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, the SHA-256 of the normalised text and its bytes, one row per document."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (x.as_py() or b"" for x in batch.column(1))
            found = [(hashlib.sha256(t.lower()).digest(), len(t)) for t in texts]  # lower() of bytes changes A-Z only
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int64()), pa.array([d for d, _ in found], pa.binary()),
                 pa.array([n for _, n in found], pa.int64())], ["doc_id", "digest", "n_bytes"])

    plain = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).cast("binary").alias("text"))
    return plain.mapInArrow(digest, "doc_id bigint, digest binary, n_bytes bigint")


def group_batch(digests: DataFrame) -> DataFrame:
    """One row per distinct text: the largest id and the number of rows; copies are counted before the shuffle."""
    return digests.groupBy("digest", "n_bytes").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))


def _keys(digests: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(digests.to_pylist()), "<u8")[::4]


def _bucket(buckets: int):
    return F.pmod(F.xxhash64("digest"), F.lit(buckets)).cast("int").alias("bucket")


def snapshot_filters(groups: DataFrame, buckets: int) -> DataFrame:
    """One binary-fuse filter per hash bucket of a snapshot's distinct texts."""

    def build(table: pa.Table) -> pa.Table:
        return pa.table({"bucket": table["bucket"][:1], "filter": pa.array([fuse_filter.build(_keys(table["digest"]))], pa.binary())})

    return groups.select(_bucket(buckets), "digest").groupBy("bucket").applyInArrow(build, "bucket int, filter binary")


def screen(groups: DataFrame, filters: DataFrame, buckets: int) -> DataFrame:
    """``groups`` with ``maybe_known``: false only where the filters prove a text absent from the snapshot."""
    schema = "digest binary, n_bytes bigint, keep_id bigint, group_size bigint, maybe_known boolean"

    def look_up(batch: pa.Table, own: pa.Table) -> pa.Table:
        hits = np.zeros(batch.num_rows, bool)
        for packed in own["filter"].to_pylist():
            hits |= fuse_filter.contains(packed, _keys(batch["digest"]))
        return batch.drop_columns(["bucket"]).append_column("maybe_known", pa.array(hits))

    return (groups.select(_bucket(buckets), "digest", "n_bytes", "keep_id", "group_size").groupBy("bucket")
            .cogroup(filters.groupBy("bucket")).applyInArrow(look_up, schema))


def dedup_batch(spark: SparkSession, snapshot: DataFrame, batch: DataFrame, doc_id: str = "doc_id",
                text: str = "text", bucket_digests: int = BUCKET_DIGESTS) -> DataFrame:
    """One row per document of ``snapshot`` and ``batch``: doc_id, keep_id, group_size, kept, text_sha256."""
    old_rows = staged(spark, text_digests(snapshot, doc_id, text), "snapshot-digests")
    new_rows = staged(spark, text_digests(batch, doc_id, text), "batch-digests")
    old, new = group_batch(old_rows), group_batch(new_rows)
    buckets = max(1, max(old_rows.count(), new_rows.count()) // bucket_digests)  # a bucket holds digests of both sides
    screened = staged(spark, screen(new, snapshot_filters(old, buckets), buckets), "screened")

    same = ["digest", "n_bytes"]
    positives = screened.where("maybe_known").drop("maybe_known")
    known = old.withColumnsRenamed({"keep_id": "old_id", "group_size": "old_size"})
    # A snapshot text that the batch has again, and every other text of either side, each exactly once.
    joined = known.join(positives, same, "full").select(
        *same, F.greatest("old_id", "keep_id").alias("keep_id"),
        (F.coalesce("old_size", F.lit(0)) + F.coalesce("group_size", F.lit(0))).alias("group_size"))
    groups = joined.unionByName(screened.where("not maybe_known").drop("maybe_known"))
    rows = attach_facts(old_rows.unionByName(new_rows), groups, same, "group_size", F.col("doc_id"))
    return rows.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                       F.lower(F.hex("digest")).alias("text_sha256"))
