"""Removing passages that occur more than once in a corpus.

A window is a run of consecutive words of one document. Words covered by a
window that also starts anywhere else are removed. Three passes over the texts
do this without shuffling every window:

1. Every task counts its windows in a count-min sketch; the sketches are merged.
   A sketch may overestimate a count but never underestimates it.
2. Only windows estimated to repeat are grouped exactly, by a 96-bit hash.
   That finds the few that the sketch took for repeats although they are unique.
3. Every document removes its estimated windows except those few.

The merged sketch is the only thing sent to all executors. Its size is fixed by
``sketch_bits`` and does not grow with the corpus; a corpus too large for it
sends more windows to the exact pass, and the result stays the same.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard as zstd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from grainwise.llm.storage import chunked, map_arrow
from grainwise.sources.tables import table_scan

ROWS = 2  # counters per window
BLOCK_BITS = 20  # cells per row of the sketch table, as a power of two
TOGETHER = 1_000_000  # bytes of text whose windows are held at a time
FLUSH = 4_000_000  # windows counted before a task emits its sketch so far
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)  # odd multipliers of the two window hashes


def _mixed(h: np.ndarray) -> np.ndarray:
    """Spread a hash over all 64 bits (the finaliser of MurmurHash3)."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def _window_sums(words: np.ndarray, size: int, base: int) -> np.ndarray:
    """Polynomial hash modulo 2**64 of every run of ``size`` values."""
    n = len(words)
    powers = np.full(n, base, np.uint64)
    inverse = np.full(n, pow(base, -1, 1 << 64), np.uint64)
    powers[0] = inverse[0] = 1
    total = np.cumsum(words * np.multiply.accumulate(powers), dtype=np.uint64)
    sums = total[size - 1 :].copy()
    sums[1:] -= total[: n - size]
    return sums * np.multiply.accumulate(inverse)[: n - size + 1]


class Windows:
    """The words of a batch of texts and the hashes of their windows."""

    def __init__(self, texts: list[bytes | None], size: int):
        self.size = size
        self.words = [(text or b"").split() for text in texts]
        counts = np.array([len(x) for x in self.words], np.int64)
        self.ends = np.cumsum(counts)
        self.starts = self.ends - counts
        total = int(self.ends[-1]) if len(counts) else 0
        hashes = np.fromiter(
            (h for words in self.words for h in map(xxhash.xxh64_intdigest, words)),
            np.uint64,
            total,
        )
        self.doc = np.repeat(np.arange(len(counts)), counts)
        # Position of each window's first word; windows end within their text.
        self.at = np.nonzero(np.arange(total) + size <= self.ends[self.doc])[0]
        if len(self.at):
            self.low = _mixed(_window_sums(hashes, size, BASES[0])[self.at])
            self.high = _mixed(_window_sums(_mixed(hashes), size, BASES[1])[self.at])
        else:
            self.low = self.high = np.zeros(0, np.uint64)


def _cells(hashes: np.ndarray, bits: int) -> list[np.ndarray]:
    """The cell of each window in every row of the sketch, counted through."""
    mask = np.uint64((1 << bits) - 1)
    rows = (hashes & mask, (hashes >> np.uint64(32)) & mask)
    return [(cells | np.uint64(row << bits)).astype(np.uint32) for row, cells in enumerate(rows)]


def _packed(cells: np.ndarray) -> bytes:
    """Ascending offsets within a block as steps, all low bytes first: these compress well."""
    offsets = cells & np.uint32((1 << BLOCK_BITS) - 1)
    steps = np.diff(offsets, prepend=np.uint32(0))
    return steps.view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    steps = np.frombuffer(data, np.uint8).reshape(4, -1).T.copy().view(np.uint32)
    return np.cumsum(steps.ravel())


class Sketch:
    """The merged sketch: which of its ``2 * 2**bits`` cells count two windows or more.

    It travels compressed, so a small corpus sends little.
    """

    def __init__(self, bits: int, packed: bytes | None = None):
        self.bits = bits
        # Tasks only read the bitmap, so they use the unpacked bytes as they are.
        if packed:
            self.bitmap = np.frombuffer(zstd.decompress(packed), np.uint8)
        else:
            self.bitmap = np.zeros((ROWS << bits) // 8, np.uint8)

    def __reduce__(self):
        return Sketch, (self.bits, zstd.compress(self.bitmap))

    def put(self, block: int, cells: np.ndarray) -> None:
        start = block << (BLOCK_BITS - 3)
        self.bitmap[start : start + len(cells)] = cells

    def repeats(self, hashes: np.ndarray) -> np.ndarray:
        """Which windows are estimated to occur twice or more."""
        found = np.ones(len(hashes), bool)
        for cells in _cells(hashes, self.bits):
            byte = self.bitmap[cells >> np.uint32(3)]
            found &= (byte << (cells & np.uint32(7)).astype(np.uint8)) & np.uint8(128) != 0
        return found


def repeat_sketch(texts: DataFrame, size: int, bits: int) -> Sketch:
    """Count the windows of all texts, given as one BINARY column ``text``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        held: list[np.ndarray] = []
        for batch in chunked(batches, "text", TOGETHER):
            held += _cells(Windows(batch.column("text").to_pylist(), size).low, bits)
            if sum(map(len, held)) >= ROWS * FLUSH:
                yield emit(held)
                held = []
        if sum(map(len, held)):
            yield emit(held)

    def emit(held: list[np.ndarray]) -> dict:
        cells, counts = np.unique(np.concatenate(held), return_counts=True)
        blocks, starts = np.unique(cells >> np.uint32(BLOCK_BITS), return_index=True)
        ends = [*starts[1:].tolist(), len(cells)]
        parts = [(cells[a:b], counts[a:b] > 1) for a, b in zip(starts.tolist(), ends)]
        return {
            "block": blocks.astype(np.int32),
            "once": [_packed(c[~many]) for c, many in parts],
            "more": [_packed(c[many]) for c, many in parts],
        }

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        block, seen, twice = None, None, None
        for batch in batches:
            for key, once, more in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if key != block:
                    if block is not None and twice.any():
                        yield {"block": [block], "cells": [zstd.compress(np.packbits(twice))]}
                    block = key
                    seen, twice = np.zeros((2, 1 << BLOCK_BITS), bool)
                cells = _unpacked(once)
                twice[cells] |= seen[cells]
                seen[cells] = True
                cells = _unpacked(more)
                seen[cells] = twice[cells] = True
        if block is not None and twice.any():
            yield {"block": [block], "cells": [zstd.compress(np.packbits(twice))]}

    partial = map_arrow(texts, count, "block int, once binary, more binary")
    merged = map_arrow(
        partial.repartition("block").sortWithinPartitions("block"), merge, "block int, cells binary"
    ).toArrow()
    sketch = Sketch(bits)
    for block, cells in zip(merged.column("block").to_pylist(), merged.column("cells").to_pylist()):
        sketch.put(block, np.frombuffer(zstd.decompress(cells), np.uint8))
    return sketch


def remove_repeats(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    window_words: int = 35,
    sketch_bits: int = 29,
) -> DataFrame:
    """Remove every word that a repeated window covers.

    Words are runs of characters other than ASCII white space. Windows are
    judged on the input, so copies lose a shared passage everywhere. Returns
    one row per input row:

    * ``row``: a struct of the input's other columns, whatever their names;
    * ``text``: the kept words joined by one space, or the text as it came if
      nothing was removed (NULL stays NULL);
    * ``n_words``, ``n_removed`` and ``kept_sha256``, the digest of the kept
      words joined by one space.

    Texts shorter than a window keep all words. Rows that share an id, or lack
    one, are texts of their own: what they have in common is repeated.
    """
    spark = docs.sparkSession
    size = window_words
    text = F.col(text_col).cast("binary").alias("text")
    sketch = spark.sparkContext.broadcast(repeat_sketch(docs.select(text), size, sketch_bits))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in chunked(batches, "text", TOGETHER):
            windows = Windows(batch.column("text").to_pylist(), size)
            found = sketch.value.repeats(windows.low)
            keys = batch.column("key").to_numpy(zero_copy_only=False)
            yield {
                "low": windows.low[found].view(np.int64),
                "high": (windows.high[found] >> np.uint64(32)).astype(np.uint32).view(np.int32),
                "key": keys[windows.doc[windows.at[found]]],
            }

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in chunked(batches, "text", TOGETHER):
            texts = batch.column("text").to_pylist()
            windows = Windows(texts, size)
            found = sketch.value.repeats(windows.low)
            # A window that is alone in the corpus needs no document beside its hash.
            alone = pc.list_flatten(batch.column("alone")).to_numpy(zero_copy_only=False)
            found &= ~np.isin(windows.low, alone.astype(np.int64).view(np.uint64))
            edges = np.zeros(len(windows.doc) + 1, np.int64)
            edges[windows.at[found]] += 1
            edges[windows.at[found] + size] -= 1
            gone = np.cumsum(edges[:-1]) > 0
            out = {"row": batch.column("row"), "n_words": windows.ends - windows.starts}
            out |= {"text": [], "n_removed": [], "kept_sha256": []}
            for i, words in enumerate(windows.words):
                removed = gone[windows.starts[i] : windows.ends[i]]
                kept = b" ".join(compress(words, (~removed).tolist()))
                changed = bool(removed.any())
                out["text"].append(kept if changed else texts[i])
                out["n_removed"].append(int(removed.sum()))
                out["kept_sha256"].append(hashlib.sha256(kept).hexdigest())
            yield out

    # Ids may be missing or repeated, so the text tells such rows apart.
    key = F.xxhash64(F.col(id_col).cast("string"), F.col(text_col))
    alone = (
        map_arrow(docs.select(key.alias("key"), text), suspects, "low bigint, high int, key bigint")
        .groupBy("low", "high")
        .agg(F.count(F.lit(1)).alias("n"), F.min("key").alias("key"))
        .where("n = 1")
        .groupBy("key")
        .agg(F.collect_list("low").alias("alone"))
    )
    rows = docs.select(
        key.alias("key"), F.struct(*[c for c in docs.columns if c != text_col]).alias("row"), text
    )
    joined = rows.join(alone, "key", "left").select("row", "text", "alone")
    schema = (
        StructType([joined.schema["row"]])
        .add("text", "binary")
        .add("n_words", "long")
        .add("n_removed", "long")
        .add("kept_sha256", "string")
    )
    return map_arrow(joined, keep, schema).withColumn("text", F.col("text").cast("string"))


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What removing repeated 35-word windows leaves of every document."""
    kept = remove_repeats(table_scan(spark, base_dir, "documents", ["doc_id", "text"]))
    return kept.select("row.doc_id", "n_words", "n_removed", "kept_sha256")
