"""Phrases whose words occur together far more often than by chance.

Texts are cut into chunks where the words themselves say so: behind every run of
words whose hash has a certain remainder. Equal passages thus give equal chunks
wherever they stand, and only distinct chunks are kept, with their frequency.
Neighbouring chunks overlap by the words of the run, so every phrase lies whole
in some chunk; one that lies in the overlap belongs to the second chunk.

Phrases are counted inside the distinct chunks, each weighted by its frequency,
first single words, then ever longer phrases. A phrase can only be frequent if
it is frequent without its first and without its last word; a bitmap of fixed
size, sent to every task, sorts out most others before anything is shuffled.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard as zstd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grainwise.llm.storage import chunked, map_arrow, stored
from grainwise.sources.tables import table_scan

BREAK = b"\xff"  # stands between pieces of text; no word has this byte
CHUNK = 48  # mean number of words from one cut to the next
HELD = 32_000_000  # bytes of distinct chunks that a task holds before it passes them on
MAP_BITS = 28  # size of the bitmap of frequent phrases, as a power of two
BLOCK_BITS = 20  # bits of it that are put together in one task
FACTOR = np.uint64(0x9E3779B97F4A7C15)

# A-Z to lower case, tabs to spaces, ends of pieces to line feeds.
_PLAIN = bytes.maketrans(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz \n\n\n\n\n\n\n\n\n"
)


def split_words(text: bytes) -> list[bytes]:
    """Words of a text, with ``BREAK`` where a piece ends."""
    return text.translate(_PLAIN).replace(b"\n", b" \xff ").split()


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def phrase_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` words, given the hash of each word."""
    total = hashes[: max(len(hashes) - size + 1, 0)].copy()
    for i in range(1, size):
        total = (total ^ (total >> np.uint64(29))) * FACTOR + hashes[i : len(hashes) - size + 1 + i]
    return (total ^ (total >> np.uint64(32))) * FACTOR


def parse_chunks(docs: DataFrame, lang_col: str, text_col: str, overlap: int) -> DataFrame:
    """Distinct chunks of all texts per language, and how often each occurs.

    A phrase belongs to a chunk if it starts before the chunk's last ``overlap`` words.
    """
    end = [BREAK] * overlap

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        held: Counter[tuple[str, bytes]] = Counter()
        size = 0
        for batch in chunked(batches, "text"):
            for lang, text in zip(*(column.to_pylist() for column in batch.columns)):
                words = split_words(text or b"") + end
                cuts = np.flatnonzero(phrase_hashes(word_hashes(words), overlap) % np.uint64(CHUNK) == 0)
                start = 0
                last = len(words) - overlap
                for cut in [*cuts[(cuts > 0) & (cuts < last)].tolist(), *([last] if last else [])]:
                    chunk = b" ".join(words[start : cut + overlap])
                    held[lang, chunk] += 1
                    size += len(chunk)
                    start = cut
                if size > HELD:
                    yield emit(held)
                    held, size = Counter(), 0
        yield emit(held)

    def emit(held: Counter) -> dict:
        langs, chunks = zip(*held) if held else ((), ())
        return {"lang": list(langs), "chunk": list(chunks), "n": list(held.values())}

    texts = docs.select(
        F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).cast("binary").alias("text")
    )
    parsed = map_arrow(texts, parse, "lang string, chunk binary, n bigint")
    return parsed.groupBy("lang", "chunk").agg(F.sum("n").alias("n"))


class PhraseMap:
    """A bitmap that has the bit of every phrase put in, and of some others by chance."""

    def __init__(self, packed: list[tuple[int, bytes]]):
        self.packed = packed
        self.bits: np.ndarray | None = None

    def __reduce__(self):
        return PhraseMap, (self.packed,)

    def has(self, langs: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        if self.bits is None:
            self.bits = np.zeros(1 << (MAP_BITS - 3), np.uint8)
            for block, data in self.packed:
                start = block << (BLOCK_BITS - 3)
                self.bits[start : start + (1 << (BLOCK_BITS - 3))] = np.frombuffer(
                    zstd.decompress(data), np.uint8
                )
        cells = map_cells(langs, hashes)
        return self.bits[cells >> 3] >> (cells & 7).astype(np.uint8) & 1 != 0


def map_cells(langs: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return (((hashes ^ langs) * FACTOR) >> np.uint64(64 - MAP_BITS)).astype(np.int64)


def phrase_map(phrases: DataFrame) -> PhraseMap:
    """The bitmap of a table of phrases of one length, put together block by block."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            if not batch.num_rows:
                continue
            langs = [xxhash.xxh3_64_intdigest(x) for x in batch.column("lang").to_pylist()]
            words = [phrase.encode().split(b" ") for phrase in batch.column("phrase").to_pylist()]
            hashes = np.concatenate([phrase_hashes(word_hashes(x), len(x)) for x in words])
            cells = np.unique(map_cells(np.array(langs, np.uint64), hashes))
            yield {"block": cells >> BLOCK_BITS, "cell": cells & ((1 << BLOCK_BITS) - 1)}

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for block, cells in zip(batch.column(0).to_pylist(), batch.column(1)):
                bits = np.zeros(1 << BLOCK_BITS, bool)
                bits[cells.values.to_numpy()] = True
                yield {"block": [block], "bits": [zstd.compress(np.packbits(bits, bitorder="little"))]}

    cells = map_arrow(phrases, mark, "block int, cell int").groupBy("block")
    packed = map_arrow(cells.agg(F.collect_set("cell").alias("cells")), pack, "block int, bits binary")
    return PhraseMap([(row["block"], bytes(row["bits"])) for row in packed.collect()])


def count_phrases(chunks: DataFrame, size: int, overlap: int, shorter: PhraseMap | None) -> DataFrame:
    """Occurrences of the phrases of ``size`` words whose parts ``shorter`` has."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in chunked(batches, "chunk"):
            texts = [chunk.split(b" ") for chunk in batch.column("chunk").to_pylist()]
            words = [word for text in texts for word in text]
            lengths = np.fromiter(map(len, texts), np.int64, len(texts))
            coded = batch.column("lang").dictionary_encode()
            names = coded.dictionary.to_pylist()
            code = np.repeat(coded.indices.to_numpy(), lengths)
            weight = np.repeat(batch.column("n").to_numpy(), lengths)
            place = np.arange(len(words)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            # The phrase starts before the overlap, and has no end of a piece inside.
            hashes = word_hashes(words)
            ends = np.concatenate([[0], np.cumsum(hashes == word_hashes([BREAK]))])
            at = np.flatnonzero(place < np.repeat(lengths, lengths) - overlap)
            at = at[ends[at + size] == ends[at]]
            if shorter is not None:
                part = phrase_hashes(hashes, size - 1)
                prints = np.array([xxhash.xxh3_64_intdigest(x) for x in names], np.uint64)
                for step in (0, 1):
                    at = at[shorter.has(prints[code[at]], part[at + step])]
            if not len(at):
                continue
            same = phrase_hashes(hashes, size)[at] ^ code[at].astype(np.uint64)
            _, first, group = np.unique(same, return_index=True, return_inverse=True)
            total = np.zeros(len(first), np.int64)
            np.add.at(total, group, weight[at])
            at = at[first]
            yield {
                "lang": [names[i] for i in code[at]],
                "phrase": [b" ".join(words[i : i + size]).decode() for i in at.tolist()],
                "n": total,
            }

    counted = map_arrow(chunks, count, "lang string, phrase string, n bigint")
    return counted.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def collocations(
    docs: DataFrame,
    lang_col: str = "lang",
    text_col: str = "text",
    max_words: int = 5,
    min_count: int = 100,
    absorbed_percent: int = 100,
    top: int = 2000,
) -> DataFrame:
    """The phrases of each language that hold together best.

    Texts are split at ``.,;:!?`` and line ends into pieces, and those at
    spaces and tabs into words, A-Z in lower case. Phrases have 2 to
    ``max_words`` words of one piece and ``min_count`` occurrences or more
    (``a``), overlapping ones included. Cut in two, a phrase has parts with
    ``l`` and ``r`` occurrences; its ``score`` is 1000 * a * n / (l * r),
    rounded down, at the cut where that is least (ties: the first such cut),
    with ``n`` words in the language. A phrase inside a longer one that has at
    least ``absorbed_percent`` of its occurrences is left out. Returns the
    ``top`` phrases per language with their ``rank``. A NULL language is
    'und'; NULL and empty texts have no words.
    """
    overlap = max_words - 1
    chunks = stored(parse_chunks(docs, lang_col, text_col, overlap), "chunks")
    words = stored(count_phrases(chunks, 1, overlap, None), "words")
    total = words.groupBy("lang").agg(F.sum("n").alias("all_words"))
    found = [words.where(F.col("n") >= min_count)]
    for size in range(2, max_words + 1):
        counted = count_phrases(chunks, size, overlap, phrase_map(found[-1]))
        found.append(stored(counted.where(F.col("n") >= min_count), f"phrases-{size}"))

    phrases = found[0].withColumn("size", F.lit(1))
    for size, more in enumerate(found[1:], 2):
        phrases = phrases.unionByName(more.withColumn("size", F.lit(size)))
    split = F.split("phrase", " ")

    def part(start, length):
        return F.array_join(F.slice("split", start, length), " ")

    cuts = (
        phrases.where("size > 1")
        .withColumn("split", split)
        .withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
        .select(
            "lang", "phrase", "size", "cut", F.col("n").alias("a"),
            part(F.lit(1), F.col("cut")).alias("left"),
            part(F.col("cut") + 1, F.col("size") - F.col("cut")).alias("right"),
        )
    )
    left = phrases.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l"))
    right = phrases.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r"))
    whole = "decimal(38,0)"
    score = F.expr(f"CAST(1000 * CAST(a AS {whole}) * all_words AS {whole}) div (CAST(l AS {whole}) * r)")
    scored = (
        cuts.join(left, ["lang", "left"])
        .join(right, ["lang", "right"])
        .join(total, "lang")
        .groupBy("lang", "phrase", "a", F.col("all_words").alias("n"))
        .agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best"))
    )
    # Whatever lies in a longer phrase lies in one of just one word more, at least as frequent.
    inner = F.explode(F.array(part(F.lit(1), F.col("size") - 1), part(F.lit(2), F.col("size") - 1)))
    absorbing = (
        phrases.where("size > 2")
        .withColumn("split", split)
        .select("lang", inner.alias("phrase"), "n")
        .groupBy("lang", "phrase")
        .agg(F.max("n").alias("longer"))
    )
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (
        scored.join(absorbing, ["lang", "phrase"], "left")
        .where(F.coalesce(100 * F.col("longer") < absorbed_percent * F.col("a"), F.lit(True)))
        .select("lang", "phrase", "a", "best.l", "best.r", "n", "best.score")
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= top)
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )


def documents_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words hold together best."""
    found = collocations(table_scan(spark, base_dir, "documents", ["lang", "text"]))
    return found.withColumn("rank", F.col("rank").cast("long"))
