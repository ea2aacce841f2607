"""From raw documents to packed training sequences.

``run`` applies the stages in order. Every stage works on all documents that
its predecessor kept, and its result is written to the cluster's shared folder
before the next one starts, so a failure repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grainwise.llm.packing import pack_documents
from grainwise.llm.quality import quality_scores
from grainwise.llm.repeats import remove_repeats
from grainwise.llm.simhash import simhash_groups
from grainwise.llm.storage import stored
from grainwise.llm.toxicity import is_held_out, toxicity_scores
from grainwise.sources.tables import table_scan


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    labels = table_scan(spark, sf_dir, "labels", ["doc_id", "quality"])
    return quality_scores(docs, labels).where("kept").select("row.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not predicted toxic; a fifth of the labels stays unused for audits."""
    labels = table_scan(spark, sf_dir, "labels", ["doc_id", "toxic"])
    scored = toxicity_scores(docs, labels.where(~is_held_out("doc_id")))
    return scored.where("predicted = 0").select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of every near-duplicate group: the smallest id, rows without an id last.

    Rows are told apart by a key of their own, as ids may be missing or repeated.
    """
    key = "row_key"
    while key in map(str.lower, docs.columns):
        key += "_"
    keyed = stored(docs.withColumn(key, F.monotonically_increasing_id()), "keyed-rows")
    groups = simhash_groups(keyed, id_col=key).select(F.col("doc_id").alias(key), "component_id")
    rank = F.struct(F.col("doc_id").isNull(), "doc_id", key)
    kept = (
        keyed.select("doc_id", key)
        .join(groups, key)
        .groupBy("component_id")
        .agg(F.min_by(key, rank).alias(key))
    )
    return keyed.join(kept, key, "left_semi").select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that occur more than once, lengths brought up to date."""
    kept = remove_repeats(docs).select("row.*", "text").select(docs.columns)
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents' tokens, placed in sequences of at most 2048."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("toxicity", drop_toxic),
    ("SimHash near-dedup", drop_near_copies),
    ("substring dedup", cut_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``."""
    docs = table_scan(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-").lower())
    return docs
