"""Sets of words that are nearly equal, found without comparing all pairs."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Sets that meet at a word are compared in blocks of about this many.
BLOCK = 20_000
#: Numbers in the largest table that a comparison makes.
CELLS = 8_000_000


def similar_sets(
    sets: DataFrame, key: str, words: str, percent: int, weight: str | None = None
) -> DataFrame:
    """Pairs of sets whose common words are at least ``percent`` % of all words of both.

    ``key`` is unique and ``words`` holds distinct words. Each pair comes once, as
    columns ``a`` and ``b``. Two such sets must share one of their rarest words, so
    sets only meet at those (prefix filtering). Those that meet at a frequent word
    are dealt into blocks, and each task compares two blocks at a time.

    With ``weight``, a whole-number column, pairs are not listed but added up: every set
    that has similar ones comes with ``more``, their total weight, and ``other``, the
    smallest of their keys. There may be far more pairs than sets.
    """
    size = F.size("words")
    entries = sets.select(F.col(key).alias("key"), F.explode(words).alias("word"))
    counts = entries.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    # A set cannot reach the share without its first words, rarest first.
    first = size - F.ceil(size * percent / 100).cast("int") + 1
    ordered = (
        entries.join(counts, "word")
        .groupBy("key")
        .agg(F.sort_array(F.collect_list(F.struct("n", "word"))).alias("words"))
    )
    if weight:
        ordered = ordered.join(sets.select(F.col(key).alias("key"), F.col(weight).cast("bigint").alias("weight")), "key")
    else:
        ordered = ordered.withColumn("weight", F.lit(1).cast("bigint"))
    blocks = F.ceil(F.col("at.n") / BLOCK).cast("int")
    block = F.pmod(F.xxhash64("key"), blocks).cast("int")
    meetings = F.transform(
        F.sequence(F.lit(0), blocks - 1),
        lambda other: F.struct(F.least(block, other).alias("low"), F.greatest(block, other).alias("high")),
    )
    index = (
        ordered.select("*", F.posexplode(F.slice("words", F.lit(1), first)).alias("place", "at"))
        .where("at.n > 1")
        .select("key", "weight", F.col("words.word").alias("words"), "place", F.col("at.word").alias("word"),
                block.alias("block"), F.inline(meetings))
    )
    kind = sets.schema[key].dataType.simpleString()
    schema = f"key {kind}, more bigint, other {kind}" if weight else f"a {kind}, b {kind}"

    total, cells = weight is not None, CELLS

    def compare(table: pa.Table) -> pa.Table:
        return _compare_blocks(table, percent, total, cells)

    found = index.groupBy("word", "low", "high").applyInArrow(compare, schema)
    if not weight:
        return found
    return found.groupBy("key").agg(F.sum("more").alias("more"), F.min("other").alias("other"))


def _compare_blocks(table: pa.Table, percent: int, total: bool, cells: int) -> pa.Table:
    """Similar sets among those that share a word, from one block or across two.

    Sets may share several of their rarest words; a pair is taken at the first.
    """
    table = table.combine_chunks().sort_by("key")
    keys = table["key"].combine_chunks()
    one_block = table["low"][0].as_py() == table["high"][0].as_py()
    if len(keys) < 2 or not one_block and pc.count_distinct(table["block"]).as_py() < 2:
        none = keys.slice(0, 0)
        columns = {"key": none, "more": pa.array([], pa.int64()), "other": none} if total else {"a": none, "b": none}
        return pa.table(columns)
    place, weights, side = (table[c].to_numpy() for c in ("place", "weight", "block"))
    lists = table["words"].combine_chunks()
    sizes = pc.list_value_length(lists).to_numpy()
    codes = lists.flatten().dictionary_encode().indices.to_numpy()
    row = np.repeat(np.arange(len(sizes)), sizes)
    early = np.arange(len(codes)) - np.repeat(np.cumsum(sizes) - sizes, sizes) < place[row]
    # Words of one set only are common to none.
    shared = np.bincount(codes)[codes] > 1
    row, early = row[shared], early[shared]
    codes = np.unique(codes[shared], return_inverse=True)[1]
    width = int(codes.max()) + 1
    starts = np.searchsorted(row, np.arange(len(sizes) + 1))
    # Sums of 200 times a size must be exact.
    number = np.float32 if sizes.max() < 40_000 else np.float64
    step = max(1, min(2000, cells // width))

    def chunks(rows: np.ndarray) -> list[np.ndarray]:
        """Rows of like size together, in order of their keys."""
        by_size = rows[np.argsort(sizes[rows], kind="stable")]
        return [np.sort(by_size[i : i + step]) for i in range(0, len(rows), step)]

    def tables(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which words each set has, and which of them come before the shared one."""
        both = np.zeros((2, len(rows), width), number)
        for i, r in enumerate(rows):
            part = slice(starts[r], starts[r + 1])
            both[0, i, codes[part]] = 1
            both[1, i, codes[part][early[part]]] = 1
        return both[0], both[1]

    low, high = side.min(), side.max()
    low_rows, high_rows = np.flatnonzero(side == low), np.flatnonzero(side == high)
    more, other = np.zeros(len(sizes), np.int64), np.full(len(sizes), len(sizes))
    pairs = [np.zeros((2, 0), np.int64)]
    right = chunks(high_rows)
    for i, a in enumerate(chunks(low_rows)):
        words_a, early_a = tables(a)
        for j, b in enumerate(right):
            small, large = sorted((a, b), key=lambda rows: sizes[rows].max())
            if (one_block and j < i) or 100 * sizes[small].max() < percent * sizes[large].min():
                continue
            words_b, early_b = (words_a, early_a) if one_block and i == j else tables(b)
            both = (percent * sizes[a]).astype(number)[:, None] + (percent * sizes[b]).astype(number)
            alike = (words_a @ words_b.T) * number(100 + percent) >= both
            alike &= early_a @ early_b.T == 0
            if one_block and i == j:
                np.fill_diagonal(alike, False)
                if not total:
                    alike = np.triu(alike)
            if not total:
                x, y = np.nonzero(alike)
                pairs.append(np.stack([a[x], b[y]]))
                continue
            sides = [(a, b, alike)] if one_block and i == j else [(a, b, alike), (b, a, alike.T)]
            for mine, others, found in sides:
                more[mine] += (found @ weights[others].astype(np.float64)).astype(np.int64)
                first = np.where(found.any(axis=1), others[found.argmax(axis=1)], len(sizes))
                other[mine] = np.minimum(other[mine], first)
    if total:
        rows = np.flatnonzero(other < len(sizes))
        return pa.table({"key": keys.take(rows), "more": more[rows], "other": keys.take(other[rows])})
    a, b = np.concatenate(pairs, axis=1)
    return pa.table({"a": keys.take(a), "b": keys.take(b)})
