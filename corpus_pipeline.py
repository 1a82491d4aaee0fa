"""From raw documents to packed training sequences, in five stages that each write what they keep.

``run`` applies the stages to the documents table of a folder; every stage reads its predecessor's Parquet output.

Null and empty texts are too short to be kept. Of equal texts the largest id stays, of near copies the smallest. Rows that
repeat an id stay or go together; rows without an id always stay if their text is good. Documents may have any further
columns, which are carried up to the packing. No documents give no sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm import exact_dedup, mixing, near_dedup, packing, quality_rules
from martlet.llm.common import staged
from martlet.sources.tables import read_source

# The mixture's order, as a column that only the last two stages see. Documents that have such a column lose it.
POSITION = "_mixture_position"


def _without_dropped(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The rows of ``docs`` but for ids that ``verdicts`` only drops; rows without an id stay."""
    dropped = verdicts.groupBy("doc_id").agg(F.max("kept").alias("kept")).where("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that break a quality rule."""
    return quality_rules.keep_good(docs)


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text; the later half of the ids arrives after the earlier half."""
    middle = docs.agg(F.floor((F.min("doc_id") + F.max("doc_id")) / 2)).first()[0]
    arrives = F.coalesce(F.col("doc_id") > F.lit(middle), F.lit(False))
    return _without_dropped(docs, exact_dedup.dedup_batch(spark, docs.where(~arrives), docs.where(arrives)))


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each class of near-identical texts."""
    return _without_dropped(docs, near_dedup.near_classes(spark, docs))


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, in an order that holds every source by its target weight throughout; ``POSITION`` is that order."""
    position = F.col("slot") * mixing.BLOCK_BYTES + F.pmod("place", F.lit(mixing.BLOCK_BYTES))
    placed = mixing.mix_sources(spark, docs.drop(POSITION)).select("row.*", position.alias(POSITION))
    return placed.repartitionByRange(POSITION).sortWithinPartitions(POSITION)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The training sequence and place of every piece of every document; sequences keep the order of the mixture."""
    return packing.pack_in_order(spark, packing.token_pieces(docs, packing.tokenizer_path(), position=POSITION))


STAGES = [
    ("quality_rules", good_quality),
    ("exact_dedup", without_copies),
    ("near_dedup", without_near_copies),
    ("source_mixture", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table in ``sf_dir``."""
    docs = read_source(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(spark, stage(spark, docs, sf_dir), f"stage-{name}")
    return docs
