"""Byte-level BPE encoding that reuses chunks shared by several documents.

A rolling hash of the text itself decides where chunks end, so documents that
share a passage share its chunks wherever the passage stands. Each task encodes
a chunk once and remembers the ids of its inner part: from the first to the last
place where the tokenizer certainly splits, whatever comes before or after. The
text around a joint of two chunks is encoded anew, up to where both sides agree
on such a place; if a chunk has none, the joint extends over it to the next one.
The ids are therefore exactly those of the whole text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from grainwise.llm.storage import chunked, map_arrow
from grainwise.llm.tokens import ID_TYPE, TokenIds, default_tokenizer
from grainwise.sources.tables import table_scan

#: The tokenizer always splits between a word and a space after it.
_SPLIT = re.compile(r"(?<=\S) ")
WINDOW = 16  # bytes under the rolling hash
STEP = 0x9E3779B1  # odd multiplier of the rolling hash


def chunk_ends(data: bytes, mean: int) -> list[int]:
    """Where the chunks of a text end, by a rolling hash of its last bytes.

    ``mean``, a power of two, is the usual length. No character is cut.
    """
    if len(data) <= WINDOW:
        return [len(data)]
    values = np.frombuffer(data, np.uint8)
    # Each doubling turns the hash of n bytes ending here into that of 2n bytes.
    hashes, span, factor = values.astype(np.uint32) + np.uint32(1), 1, STEP
    while span < WINDOW:
        hashes = hashes[span:] + hashes[:-span] * np.uint32(factor)
        span, factor = span * 2, factor * factor % (1 << 32)
    marks = np.nonzero((hashes >> np.uint32(12)) & np.uint32(mean - 1) == 0)[0] + WINDOW
    marks = marks[marks < len(data)]
    ends = marks[(values[marks] & 0xC0) != 0x80].tolist()
    return [*ends, len(data)]


def _last_split(text: str) -> int:
    """Start of the last match of ``_SPLIT`` in a text that has one."""
    end = text.rfind(" ")
    while end == 0 or text[end - 1].isspace():
        end = text.rfind(" ", 0, end)
    return end


class ChunkEncoder:
    """Encodes texts chunk by chunk; at most ``limit`` bytes of chunks are remembered."""

    def __init__(self, path: str, mean: int = 1_024, limit: int = 16_000_000):
        self.token_ids = TokenIds(path)
        self.mean, self.limit = mean, limit
        self.known: dict[bytes, tuple[str, bytes | None, str]] = {}
        self.held = 0

    def chunk(self, data: bytes) -> tuple[str, bytes | None, str]:
        """Text before the first certain split, ids up to the last one, text after it."""
        if data not in self.known:
            text = data.decode()
            first = _SPLIT.search(text)
            if first:
                start, end = first.start(), _last_split(text)
                found = (text[:start], self.token_ids.encode(text[start:end]), text[end:])
            else:
                found = (text, None, "")
            if self.held > self.limit:
                self.known, self.held = {}, 0
            self.held += len(data)
            self.known[data] = found
        return self.known[data]

    def encode(self, data: bytes) -> bytes:
        """Token ids of a UTF-8 text, as bytes."""
        out, start, joint = [], 0, ""
        for end in chunk_ends(data, self.mean):
            before, inner, after = self.chunk(data[start:end])
            joint += before
            if inner is not None:
                out += (self.token_ids.encode(joint), inner)
                joint = after
            start = end
        out.append(self.token_ids.encode(joint))
        return b"".join(out)


def encode_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    tokenizer: str | None = None,
) -> DataFrame:
    """``doc_id`` and the token ``ids`` (array) of every whole text.

    The ids are those that the tokenizers library gives without adding special
    tokens. NULL and empty texts have no ids. Every row counts on its own,
    whatever its id; other columns are ignored.
    """
    path = tokenizer or default_tokenizer()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        encoder = ChunkEncoder(path)
        for batch in chunked(batches, "text"):
            parts = [encoder.encode(x or b"") for x in batch.column("text").to_pylist()]
            ends = np.cumsum([0, *map(len, parts)], dtype=np.int64) // ID_TYPE.itemsize
            values = np.frombuffer(b"".join(parts), ID_TYPE).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))
            yield {"doc_id": batch.column("doc_id"), "ids": ids}

    rows = docs.select(
        F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("binary").alias("text")
    )
    return map_arrow(rows, run, "doc_id bigint, ids array<int>")


def decode_documents(encoded: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``doc_id``, ``ids`` and the ``text`` they stand for, special tokens included."""
    path = tokenizer or default_tokenizer()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        tokenizer = Tokenizer.from_file(path)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                # One by one: the library would start threads of its own for a batch.
                texts = [
                    tokenizer.decode(ids.as_py() or [], skip_special_tokens=False)
                    for ids in part.column("ids")
                ]
                yield {"doc_id": part.column("doc_id"), "ids": part.column("ids"), "text": texts}

    return map_arrow(encoded.select("doc_id", "ids"), run, "doc_id bigint, ids array<int>, text string")


def documents_encoded(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            ids = [x.values.to_numpy().astype(ID_TYPE).tobytes() for x in batch.column("ids")]
            yield {
                "doc_id": batch.column("doc_id"),
                "n_tokens": [len(x) // ID_TYPE.itemsize for x in ids],
                "ids_sha256": [hashlib.sha256(x).hexdigest() for x in ids],
                "decoded_sha256": [
                    hashlib.sha256(x.as_py().encode()).hexdigest() for x in batch.column("text")
                ],
            }

    encoded = encode_documents(table_scan(spark, base_dir, "documents", ["doc_id", "text"]))
    schema = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    return map_arrow(decode_documents(encoded), digest, schema)
