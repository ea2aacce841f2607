"""Grouping spelling variants: words that differ from a far commoner word by one letter.

Two words one edit apart agree in their first or in their last half. Words are
therefore grouped by both halves, and compared within a group only. There, a
bitset says for every position and letter which words of the group have that
letter at that place, 64 words to a number. Reading a word letter by letter
updates three sets for all words of the group at once: those that agree so far,
those with one other letter so far, and those that have one letter more and are
read one position further on.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grainwise.llm.storage import chunked, map_arrow, stored

LETTERS = r"[A-Za-zÀ-ÿ]+"
ASCII_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
HELD = 500_000  # distinct words that a task counts before it passes them on
PART = 32_000  # letters of a group that are compared in one piece
BATCH = 200_000  # letters that are compared in one step, whole groups


def word_counts(docs: DataFrame, text_col: str, pattern: str, min_letters: int) -> DataFrame:
    """How often each run of ``pattern`` occurs in whole texts, A-Z in lower case."""
    find = re.compile(pattern).findall

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        held: Counter[str] = Counter()
        for batch in chunked(batches, "text"):
            for text in batch.column("text").to_pylist():
                held.update(find((text or b"").translate(ASCII_LOWER).decode()))
            if len(held) > HELD:
                yield {"word": list(held), "n": list(held.values())}
                held = Counter()
        yield {"word": list(held), "n": list(held.values())}

    text = F.col(text_col).cast("binary").alias("text")
    counted = map_arrow(docs.select(text), count, "word string, n bigint")
    return counted.where(F.length("word") >= min_letters).groupBy("word").agg(F.sum("n").alias("n"))


def _grouped(words: DataFrame, min_letters: int) -> DataFrame:
    """Every word beside the halves that a word one edit away may share with it.

    ``size`` is the length of the shorter word of a pair. Groups of many letters
    are dealt out by pairs of parts, so that no task holds one whole.
    """
    size, half = F.col("size"), F.floor(F.col("size") / 2).cast("int")
    sizes = F.array(F.length("word"), F.length("word") - 1)
    head = F.struct(F.lit(False).alias("tail"), F.substring("word", F.lit(1), half).alias("half"))
    tail = F.struct(F.lit(True).alias("tail"), F.right("word", size - half).alias("half"))
    keyed = (
        words.select("word", "n", F.explode(sizes).alias("size"))
        .where(size >= min_letters)
        .select("*", F.inline(F.array(head, tail)))
    )
    key = ["size", "tail", "half"]
    parts = F.ceil(F.sum(F.length("word")) / PART).cast("int").alias("parts")
    shared = keyed.groupBy(*key).agg(F.count(F.lit(1)).alias("words"), parts).where("words > 1")
    own, other = F.pmod(F.xxhash64("word"), "parts").cast("int"), F.sequence(F.lit(0), F.col("parts") - 1)
    meets = F.transform(
        other, lambda x: F.struct(F.least("part", x).alias("low"), F.greatest("part", x).alias("high"))
    )
    dealt = keyed.join(shared, key).withColumn("part", own).select(*key, "word", "n", "part", F.inline(meets))
    key += ["low", "high"]
    return dealt.repartition(*key).sortWithinPartitions(*key)


def _one_edit_apart(words: list[str], group: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of words one edit apart in the same group, the first of ``size`` letters.

    All words have ``size`` letters or one more. ``group`` ascends.
    """
    n, width = len(words), size + 1
    codes = np.frombuffer("".join(w.ljust(width, "\0") for w in words).encode("utf-32-le"), np.uint32)
    letters, codes = np.unique(codes, return_inverse=True)
    codes = codes.reshape(n, width)
    longer = np.fromiter(map(len, words), np.int64, n) > size

    # Every group is laid out in blocks of 64 words.
    first = np.flatnonzero(np.diff(group, prepend=-1))
    count = np.diff(np.append(first, n))
    blocks = -(-count // 64)
    block_start = np.cumsum(blocks) - blocks
    place = np.arange(n) - np.repeat(first, count)
    block = np.repeat(block_start, count) + place // 64
    bit = np.uint64(1) << (place % 64).astype(np.uint64)

    def cell(block, position, code):
        return (block * width + position) * len(letters) + code

    cells = cell(block[:, None], np.arange(width), codes).ravel()
    order = np.argsort(cells, kind="stable")
    starts = np.flatnonzero(np.diff(cells[order], prepend=-1))
    index = cells[order][starts]
    sets = np.add.reduceat(np.repeat(bit, width)[order], starts)

    def having(block, position, code):
        wanted = cell(block, position, code)
        at = np.minimum(np.searchsorted(index, wanted), len(index) - 1)
        return np.where(index[at] == wanted, sets[at], np.uint64(0))

    every, long = np.zeros((2, int(blocks.sum())), np.uint64)
    np.bitwise_or.at(every, block, bit)
    np.bitwise_or.at(long, block[longer], bit[longer])

    # Every word of the shorter length meets every block of its group.
    number = np.repeat(np.arange(len(first)), count)
    word = np.flatnonzero(~longer)
    times = blocks[number[word]]
    met = np.repeat(block_start[number[word]] - np.cumsum(times) + times, times) + np.arange(times.sum())
    word = np.repeat(word, times)
    same = every[met]
    other, further = np.zeros((2, len(met)), np.uint64)
    for i in range(size):
        here = having(met, i, codes[word, i])
        further = (further | same) & having(met, i + 1, codes[word, i])
        other = (other & here) | (same & ~here)
        same &= here
    near = (other & ~long[met]) | ((further | same) & long[met])

    some = np.flatnonzero(near)
    bits = np.unpackbits(near[some].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    row, at = np.nonzero(bits)
    start = (first - block_start * 64)[number[word[some[row]]]]
    return word[some[row]], start + met[some[row]] * 64 + at


def near_words(words: DataFrame, min_letters: int) -> DataFrame:
    """All pairs of distinct words one inserted, deleted or replaced letter apart, both ways."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        held: list[tuple] = []
        letters = 0
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if held and row[:5] != held[-1][:5] and (letters > BATCH or row[0] != held[-1][0]):
                    yield pairs(held)
                    held, letters = [], 0
                held.append(row)
                letters += row[0]
        if held:
            yield pairs(held)

    def pairs(rows: list[tuple]) -> dict:
        size = rows[0][0]
        group = np.cumsum([i > 0 and rows[i][:5] != rows[i - 1][:5] for i in range(len(rows))])
        out: dict[str, list] = {"word": [], "near": [], "near_n": []}
        for i, j in zip(*(x.tolist() for x in _one_edit_apart([r[5] for r in rows], group, size))):
            _, tail, _, low, high, a, n_a, part_a = rows[i]
            b, n_b, part_b = rows[j][5:]
            # Words that share both halves are reported for the first one, and
            # parts of a group are compared with themselves only once.
            if (tail and a[: size // 2] == b[: size // 2]) or (low != high and part_a == part_b):
                continue
            found = [(a, b, n_b), (b, a, n_a)] if len(b) > size else [(a, b, n_b)]
            for column, values in zip(out.values(), zip(*found)):
                column.extend(values)
        return out

    rows = _grouped(words, min_letters).select(
        "size", "tail", "half", "low", "high", "word", "n", "part"
    )
    return map_arrow(rows, compare, "word string, near string, near_n bigint")


def spelling_variants(
    docs: DataFrame,
    text_col: str = "text",
    pattern: str = LETTERS,
    min_letters: int = 6,
    min_count: int = 5,
    ratio: int = 5,
) -> DataFrame:
    """Group the words of a corpus by the spelling they most likely stand for.

    Words are runs of ``pattern`` in whole texts, A-Z in lower case, with at
    least ``min_letters`` letters and ``min_count`` occurrences (``n``). A
    word's ``form`` is the commonest word one edit away (ties: the smallest in
    code-point order) if that occurs at least ``ratio`` times as often, which
    must be 2 or more. ``root`` follows the forms to the last; a word without a
    form is its own root. ``n_near`` counts the words one edit away and
    ``form_n`` is the form's count. One row per word; NULL and empty texts have
    no words.
    """
    if ratio < 2 or min_letters < 2:
        raise ValueError("ratio and min_letters must be 2 or more")
    words = stored(
        word_counts(docs, text_col, pattern, min_letters).where(F.col("n") >= min_count), "words"
    )
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    near = near_words(words, min_letters).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best)
    has_form = -F.col("best.less") >= ratio * F.col("n")
    formed = stored(
        words.join(near, "word", "left").select(
            "word",
            F.when(has_form, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(has_form, -F.col("best.less")).alias("form_n"),
        ),
        "forms",
    )
    # Counts grow by the ratio with every step, which bounds the chain. Each round doubles its reach.
    most = formed.agg(F.max("n")).first()[0] or 1
    steps = math.log(max(most / min_count, 1), ratio)
    links = formed.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(steps, 1)))):
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = stored(
            links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")),
            "roots",
        )
    return formed.join(links, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
