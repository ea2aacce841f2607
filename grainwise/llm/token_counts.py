"""Token counts of a SentencePiece BPE model, without producing the tokens.

BPE joins the adjacent pair of best rank in a word until no pair is left. The
words of many texts lie behind each other in flat arrays, one entry per symbol;
in every step each word joins its own best pair, all words at the same time.
The symbols that survive are the tokens. Words that recur in a batch are
counted once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from grainwise.llm.storage import chunked, map_arrow
from grainwise.sources.tables import table_scan

SPACE = "▁"  # how the vocabulary writes a space
WORD = re.compile(" *[^ ]+| +")
NEVER = np.iinfo(np.int64).max  # rank of a pair that no piece joins


def default_model() -> str:
    """The SentencePiece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class PieceRanks:
    """Which pairs of symbols a vocabulary joins, and in which order.

    For BPE models with byte fallback that leave texts as they are but for a
    space in front, and whose pieces have spaces at their start only. Anything
    else is refused, as counts could be wrong.
    """

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        if model.normalize(" ﬁ  x ") != f"{SPACE}{SPACE}ﬁ{SPACE}{SPACE}x{SPACE}":
            raise ValueError(f"{path} changes texts before it splits them")
        special = (model.is_control, model.is_unknown, model.is_byte)
        plain = [i for i in range(len(model)) if not any(test(i) for test in special)]
        pieces = [model.id_to_piece(i).replace(SPACE, " ") for i in plain]
        if any(" " in piece.lstrip(" ") for piece in pieces) or any(map(model.is_unused, plain)):
            raise ValueError(f"{path} has pieces over several words or pieces out of use")
        scores = np.array([model.get_score(i) for i in plain])
        rank = np.unique(-scores, return_inverse=True)[1]

        letters = sorted(set("".join(pieces)))
        known = set(pieces)
        number = {piece: i for i, piece in enumerate(pieces)}
        for letter in letters:
            number.setdefault(letter, len(number))
        self.size = len(number)
        self.letters = np.array([ord(x) for x in letters], np.uint32)
        self.symbols = np.array([number[x] for x in letters], np.int64)
        self.whole = np.array([x in known for x in letters])

        joins = [
            (number[piece[:cut]] * self.size + number[piece[cut:]], i)
            for i, piece in enumerate(pieces)
            for cut in range(1, len(piece))
            if piece[:cut] in number and piece[cut:] in number
        ]
        pairs, joined = np.array(sorted(joins), np.int64).reshape(-1, 2).T
        # A last entry stands for all pairs that are not joined.
        self.pairs = np.append(pairs, np.int64(NEVER))
        self.joined = np.append(joined, 0)
        self.rank = np.append(rank[joined], NEVER)
        # Joining a piece everywhere at once is safe if nothing made from it ranks as early.
        earliest = np.full(self.size, NEVER)
        for part in np.divmod(pairs, self.size):
            np.minimum.at(earliest, part, rank[joined])
        self.everywhere = np.append(earliest[joined] > rank[joined], False)
        self.inside = np.unique([_pair(ord(a), ord(b)) for x in pieces for a, b in zip(x, x[1:])])

    def _entries(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left * self.size + right
        at = np.searchsorted(self.pairs, pairs)
        return np.where((self.pairs[at] == pairs) & (left >= 0) & (right >= 0), at, len(self.pairs) - 1)

    def counts(self, words: list[str]) -> np.ndarray:
        """The number of tokens of each word, given with the spaces before it."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        word = np.repeat(np.arange(len(words)), lengths)
        at = np.minimum(np.searchsorted(self.letters, codes), len(self.letters) - 1)
        known = self.letters[at] == codes
        symbol = np.where(known, self.symbols[at], -1)
        # Characters that are no piece become one token for each of their bytes.
        size = 1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF)
        single = np.where(known & self.whole[at], 1, size)
        total = np.bincount(word, single, minlength=len(words)).astype(np.int64)

        # Two neighbours that no piece has side by side part a word for good.
        pairs = _pair(codes[:-1].astype(np.int64), codes[1:].astype(np.int64))
        near = np.minimum(np.searchsorted(self.inside, pairs), len(self.inside) - 1)
        parted = (self.inside[near] != pairs) | (word[:-1] != word[1:])
        run = np.concatenate([[0], np.cumsum(parted)]) if len(codes) else np.zeros(0, np.int64)
        entry = np.full(len(codes), len(self.pairs) - 1)
        entry[:-1][~parted] = self._entries(symbol[:-1][~parted], symbol[1:][~parted])
        while len(symbol):
            first = np.flatnonzero(np.diff(run, prepend=-1))
            best = np.minimum.reduceat(self.rank[entry], first)
            times = np.diff(np.append(first, len(run)))
            live = np.repeat(best < NEVER, times)
            best = np.repeat(best, times)[live]
            symbol, entry, run, word = symbol[live], entry[live], run[live], word[live]
            hit = np.flatnonzero(self.rank[entry] == best)
            if not len(hit):
                break
            hit = hit[self._chosen(hit, run, entry)]
            total -= np.bincount(word[hit], minlength=len(total))
            symbol[hit] = self.joined[entry[hit]]
            left = np.ones(len(symbol), bool)
            left[hit + 1] = False
            now = (np.cumsum(left) - 1)[hit]
            symbol, entry, run, word = symbol[left], entry[left], run[left], word[left]
            for place in (now, now[now > 0] - 1):
                place = place[place < len(run)]
                inner = place + 1 < len(run)
                inner[inner] = run[place[inner] + 1] == run[place[inner]]
                entry[place[~inner]] = len(self.pairs) - 1
                place = place[inner]
                entry[place] = self._entries(symbol[place], symbol[place + 1])
        return total

    def _chosen(self, hit: np.ndarray, run: np.ndarray, entry: np.ndarray) -> np.ndarray:
        """Of a run's best pairs, the first; or all that share no symbol, where that is safe."""
        order = np.arange(len(hit))
        fresh = np.diff(run[hit], prepend=-1) != 0
        apart = fresh | (np.diff(hit, prepend=-2) != 1)
        even = (order - np.maximum.accumulate(np.where(apart, order, 0))) % 2 == 0
        return fresh | (even & self.everywhere[entry[hit]])


def _pair(left, right):
    return left << 21 | right


def count_tokens(
    docs: DataFrame, text_col: str = "text", model: str | None = None, limit: int = 4096
) -> DataFrame:
    """Count the tokens of every whole text, as the sentencepiece library gives them.

    ``model`` is a SentencePiece BPE file, by default the one in the folder
    that ``TOKENIZER_DIR`` names; only the driver reads it. No begin or end is
    added, and the names of special tokens are ordinary text. Returns, per row
    of ``docs``, the struct ``row`` of its columns, ``n_bytes`` (UTF-8),
    ``n_tokens`` and ``over_limit`` (more tokens than ``limit``). NULL and
    empty texts have none.
    """
    ranks = PieceRanks(model or default_model())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in chunked(batches, "text"):
            texts = [text or "" for text in batch.column("text").to_pylist()]
            split = [WORD.findall(" " + x.replace(SPACE, " ")) if x else [] for x in texts]
            ends = np.cumsum([len(words) for words in split])
            words = pa.array([w for words in split for w in words], pa.string()).dictionary_encode()
            each = ranks.counts(words.dictionary.to_pylist())[words.indices.to_numpy()]
            tokens = np.diff(np.concatenate([[0], np.cumsum(each)])[ends], prepend=0)
            yield {
                "row": batch.column("row"),
                "n_bytes": pc.fill_null(pc.binary_length(batch.column("text")), 0),
                "n_tokens": tokens,
                "over_limit": tokens > limit,
            }

    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(text_col).alias("text"))
    schema = StructType([rows.schema["row"]]).add("n_bytes", "long").add("n_tokens", "long")
    return map_arrow(rows, count, schema.add("over_limit", "boolean"))


def documents_by_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 4096 tokens."""
    counted = count_tokens(table_scan(spark, base_dir, "documents", ["doc_id", "text"]))
    return counted.select("row.doc_id", "n_bytes", "n_tokens", "over_limit")
