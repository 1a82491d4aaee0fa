"""Entry points: each job reads its tables from a folder and returns the full result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm import chat, collocations, exact_dedup, licenses, mixing, near_dedup, packing, quality_rules, repeats, url_filter, warc
from martlet.sources.tables import read_source


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, site rule and verdict of every page's URL."""
    return url_filter.judge_urls(read_source(spark, folder, "pages"))


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page as a WARC record and read all records back through the index."""
    return warc.archive_and_read(spark, read_source(spark, folder, "pages"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in the documents, with its family."""
    docs = read_source(spark, folder, "documents")
    return licenses.LicenseScanner.train(spark, docs).scan(docs)


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The block and slot of every document in a mixture of all sources."""
    docs = read_source(spark, folder, "documents").select("doc_id", "source", F.octet_length("text").alias("n_bytes"))
    return mixing.mix_sources(spark, docs, size="n_bytes").select("row.doc_id", "row.source", "block", "slot", "place")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, broken rules and verdict of every document."""
    return quality_rules.judge(quality_rules.measure(read_source(spark, folder, "documents")))


def chat_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every logged conversation that no other one continues, rendered for training."""
    return chat.format_chats(read_source(spark, folder, "conversations"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stands for each text: the earlier half of the ids is the snapshot, the later half arrives."""
    docs = read_source(spark, folder, "documents")
    middle = docs.agg(F.floor((F.min("doc_id") + F.max("doc_id")) / 2)).first()[0]
    arrives = F.coalesce(F.col("doc_id") > F.lit(middle), F.lit(False))
    return exact_dedup.dedup_batch(spark, docs.where(~arrives), docs.where(arrives))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The training sequence and place of every piece of every document."""
    pieces = packing.token_pieces(read_source(spark, folder, "documents"), packing.tokenizer_path())
    return packing.pack_sequences(spark, pieces)


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-identical texts that every document belongs to."""
    return near_dedup.near_classes(spark, read_source(spark, folder, "documents"))


def without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages that occur again anywhere."""
    return repeats.remove_repeats(spark, read_source(spark, folder, "documents"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of every language whose words belong together most."""
    return collocations.collocations(spark, read_source(spark, folder, "documents"))
