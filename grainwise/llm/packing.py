"""Packing tokenised documents into training sequences of a fixed length.

Each task tokenises the documents it reads and packs them as they come, by the
sum-of-squares rule: a document goes to the fill level that keeps the counts of
partially filled sequences, over all levels, smallest in squares. Nothing is
shuffled, and a task holds only its partially filled sequences.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grainwise.llm.storage import chunked, map_arrow
from grainwise.llm.tokens import ID_TYPE, TokenIds, default_tokenizer
from grainwise.sources.tables import table_scan

PIECES = (
    "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint"
)
Piece = tuple  # document id, ids before the piece, its ids as bytes, ids of the document


class SequencePacker:
    """Places pieces into sequences of ``size`` ids; ``done`` gathers the rows."""

    def __init__(self, size: int, first_id: int):
        self.size = size
        self.next_id = first_id
        self.open: list[list[list[Piece]]] = [[] for _ in range(size + 1)]
        self.counts = np.zeros(size + 1, np.int64)
        self.done: list[tuple] = []

    def level_for(self, length: int) -> int:
        """The level whose use adds least to the sum of squared counts; 0 opens a sequence.

        Levels that hold nothing, full sequences included, count zero.
        """
        before = self.counts[: self.size + 1 - length]
        change = 2 * (self.counts[length:] - before) + 2
        change[0] -= 1
        change[-1] -= 1
        usable = before > 0
        usable[0] = True
        return int(np.where(usable, change, np.iinfo(np.int64).max).argmin())

    def add(self, doc_id: int | None, ids: bytes) -> None:
        total = len(ids) // ID_TYPE.itemsize
        for start in range(0, total, self.size):
            part = ids[start * ID_TYPE.itemsize : (start + self.size) * ID_TYPE.itemsize]
            length = len(part) // ID_TYPE.itemsize
            level = self.level_for(length) if length < self.size else 0
            pieces = self.open[level].pop() if level else []
            pieces.append((doc_id, start, part, total))
            self.counts[level] -= level > 0
            if level + length == self.size:
                self.close(pieces)
            else:
                self.open[level + length].append(pieces)
                self.counts[level + length] += 1

    def close(self, pieces: list[Piece]) -> None:
        offset = 0
        for doc_id, start, part, total in pieces:
            length = len(part) // ID_TYPE.itemsize
            self.done.append(
                (doc_id, start, length, zlib.crc32(part), total, self.next_id, offset)
            )
            offset += length
        self.next_id += 1

    def finish(self) -> None:
        """Cut what is left into full sequences, then into powers of two.

        A sequence whose length is a power of two needs no padding, so none is
        padded at all.
        """
        width = ID_TYPE.itemsize
        rest = [piece for level in self.open for pieces in level for piece in pieces]
        left = sum(len(part) for _, _, part, _ in rest) // width
        room = self._next_length(left)
        pieces: list[Piece] = []
        for doc_id, start, part, total in rest:
            while part:
                cut = part[: room * width]
                pieces.append((doc_id, start, cut, total))
                taken = len(cut) // width
                part, start, room, left = part[len(cut) :], start + taken, room - taken, left - taken
                if not room:
                    self.close(pieces)
                    pieces, room = [], self._next_length(left)
        self.open = [[] for _ in range(self.size + 1)]
        self.counts[:] = 0

    def _next_length(self, left: int) -> int:
        return self.size if left >= self.size else 1 << max(left.bit_length() - 1, 0)


def pack_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    tokenizer: str | None = None,
    sequence_length: int = 2048,
    end_id: int = 1,
) -> DataFrame:
    """Pack every document's token ids, closed by ``end_id``, into sequences.

    Returns one row per piece of a document: where it starts in the document
    (``start``), its ``length`` and the CRC-32 of its ids, the document's
    length in tokens, and the sequence and ``offset`` where it lies. Documents
    longer than a sequence are cut; so are some at the end of a task's input.
    NULL and empty texts consist of ``end_id`` alone. Rows that share an id, or
    lack one, are packed each on their own. Other columns are ignored.
    """
    path = tokenizer or default_tokenizer()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        token_ids = TokenIds(path)
        end = np.array([end_id], ID_TYPE).tobytes()
        packer = SequencePacker(sequence_length, TaskContext.get().partitionId() << 40)
        for batch in chunked(batches, "text"):
            for doc_id, text in zip(*(batch.column(i).to_pylist() for i in range(2))):
                packer.add(doc_id, token_ids.encode(text or "") + end)
            yield rows(packer)
        packer.finish()
        yield rows(packer)

    def rows(packer: SequencePacker) -> dict:
        done, packer.done = packer.done, []
        names = [field.split()[0] for field in PIECES.split(", ")]
        return dict(zip(names, zip(*done))) if done else dict.fromkeys(names, ())

    rows_in = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    return map_arrow(rows_in, run, PIECES)


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    return pack_documents(table_scan(spark, base_dir, "documents", ["doc_id", "text"]))
