"""Near-duplicate documents by SimHash fingerprints within a few bits of each other.

Finding partners meets in the middle: two fingerprints that differ in at most
``2 r`` bits share at least one value that is within ``r`` bits of both. Every
distinct fingerprint therefore emits all values of its ball of radius ``r``,
and rows meet on equal values. No table of all pairs is ever made, and no
pair within the distance is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grainwise.llm.components import connected_components
from grainwise.llm.storage import chunked, map_arrow, stored
from grainwise.sources.tables import table_scan

SEED = 42


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """64-bit SimHash of a text's word shingles, as an unsigned integer.

    Words are runs of bytes other than ASCII white space, with A-Z lower-cased.
    A bit is 1 if it is set in over half of the shingles' XXH64 values, repeats
    included. A text of fewer words is one shingle; one without words gives 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    total = max(1, len(words) - shingle_words + 1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, total)
    ones = np.zeros(64, np.int64)
    for start in range(0, total, 1 << 16):
        part = hashes[start : start + (1 << 16)].view(np.uint8)
        ones += np.unpackbits(part, bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > total, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and the SimHash of every whole text as the BIGINT ``print``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in chunked(batches, "text"):
            values = [fingerprint(x, shingle_words) for x in batch.column("text").to_pylist()]
            yield {
                "doc_id": batch.column("doc_id"),
                "print": np.array(values, np.uint64).view(np.int64),
            }

    rows = docs.select(
        F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("binary").alias("text")
    )
    return map_arrow(rows, run, "doc_id bigint, print bigint")


def close_prints(prints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Edges ``a``, ``b`` that connect all fingerprints within ``max_distance`` bits.

    ``prints`` holds distinct BIGINT fingerprints in the column ``print``. All
    fingerprints that share a value of their balls lie within the distance of
    each other, so linking each to the smallest of them connects the same
    groups as all their pairs would. Such a set is small whatever the data: it
    lies in one ball.
    """
    if max_distance % 2:
        raise ValueError("max_distance must be even: the balls have half that radius")
    masks = [
        sum(1 << bit for bit in bits)
        for size in range(max_distance // 2 + 1)
        for bits in combinations(range(64), size)
    ]
    signed = np.array(masks, np.uint64).view(np.int64).tolist()
    balls = prints.select(
        "print", F.explode(F.array(*[F.lit(m) for m in signed])).alias("mask")
    ).select("print", F.col("print").bitwiseXOR(F.col("mask")).alias("value"))
    lowest = F.min("print").over(Window.partitionBy("value"))
    return (
        balls.select(F.col("print").alias("a"), lowest.alias("b"))
        .where("a != b")
        .distinct()
        .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)
    )


def simhash_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 hex digits)
    and ``component_id``, the smallest id in the group. NULL and blank texts
    have fingerprint zero and form a group like any other; rows with a NULL id
    are grouped but never name a group. Other columns are ignored.
    """
    marked = stored(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    prints = marked.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    linked = connected_components(close_prints(prints.select("print"), max_distance))
    named = prints.join(linked, F.col("print") == F.col("node"), "left").select(
        "print", "first_id", F.coalesce("component", "print").alias("component")
    )
    names = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = named.join(names, "component").select("print", "component_id")
    return marked.join(named, "print").select(
        "doc_id",
        F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"),
        "component_id",
    )


def documents_by_simhash(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash group of every document: 3-word shingles, at most 2 differing bits."""
    return simhash_groups(table_scan(spark, base_dir, "documents", ["doc_id", "text"]))
