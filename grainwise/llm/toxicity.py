"""Toxicity scores from the nearest labelled examples.

Every labelled text is indexed by all of its words, weighted by TF-IDF with the
frequencies of all documents. A document's cosine with each example is computed
exactly: the commonest words, which nearly every example has, through one dense
product for many documents at once, all others through their lists of examples.
The nearest examples vote by their similarity. Words found mostly in toxic
examples are a second signal, and votes among the examples calibrate the score.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from grainwise.llm.models import bounded_sample, fit_logistic, logit, probability
from grainwise.llm.storage import chunked, map_arrow, stored
from grainwise.sources.tables import table_scan

COMMON = 256  # terms whose weights are kept for every example
TOGETHER = 32  # documents per dense product
PIECE = 16  # examples per dense product; small products start no threads of their own


def term_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Distinct words of each text, in lower case, and how often they occur.

    Returns parallel arrays of text number, word number and count, sorted by
    text, and the words themselves.
    """
    lower = pc.utf8_lower(pc.fill_null(texts, ""))
    split = pc.split_pattern_regex(lower, pattern=r"[^\pL\pM\pN_]+")
    owner = pc.list_parent_indices(split).to_numpy()
    coded = pc.list_flatten(split).dictionary_encode()
    words, size = coded.dictionary, max(len(coded.dictionary), 1)
    pairs, counts = np.unique(
        owner.astype(np.int64) * size + coded.indices.to_numpy(), return_counts=True
    )
    text, word = np.divmod(pairs, size)
    blank = pc.index(words, "").as_py()  # before and after the first and last word
    real = word != blank
    return text[real], word[real], counts[real], words


class ExampleIndex:
    """Inverted index of unit TF-IDF vectors.

    ``example``, ``term`` and ``count`` are parallel arrays, one entry per
    distinct term of an example, of ``size`` examples. ``idf`` holds a weight per
    term and, last, that of terms that no example has; their number is -1.
    """

    def __init__(
        self, example: np.ndarray, term: np.ndarray, count: np.ndarray, size: int, idf: np.ndarray
    ):
        self.size, self.idf = size, idf
        order = np.lexsort((example, term))
        self.examples = example[order].astype(np.min_scalar_type(size))
        self.counts = count[order].astype(np.min_scalar_type(count.max(initial=1)))
        self.lengths = np.bincount(term, minlength=len(idf))
        self.ends = np.cumsum(self.lengths)
        common = np.argsort(-self.lengths, kind="stable")[:COMMON]
        self.column = np.full(len(idf), -1)
        self.column[common] = np.arange(len(common))
        self.logs = np.append(0, 1 + np.log(np.arange(1, count.max(initial=1) + 1)))

    @cached_property
    def scale(self) -> np.ndarray:
        """What makes each example's vector one of length one."""
        squares = np.zeros(self.size)
        for first in range(0, len(self.idf), 10_000):  # a few terms at a time need little memory
            terms = slice(first, first + 10_000)
            lengths, ends = self.lengths[terms], self.ends[terms]
            part = slice(ends[0] - lengths[0], ends[-1])
            weights = np.repeat(self.idf[terms], lengths) * self.logs[self.counts[part]]
            squares += np.bincount(self.examples[part], weights**2, minlength=self.size)
        return 1 / np.sqrt(np.maximum(squares, 1e-300))

    @cached_property
    def dense(self) -> np.ndarray:
        """Weights of the common terms in every example, but for what only depends on one of them."""
        common = np.flatnonzero(self.column >= 0)
        dense = np.zeros((self.size // PIECE + 1, len(common), PIECE))
        for t in common:
            part = slice(self.ends[t] - self.lengths[t], self.ends[t])
            piece, place = np.divmod(self.examples[part], PIECE)
            dense[piece, self.column[t], place] = self.logs[self.counts[part]]
        return dense

    def nearest(
        self, text: np.ndarray, term: np.ndarray, count: np.ndarray, n: int, k: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Per text, the ``k`` examples of highest cosine above zero, ties to the lower number.

        The arrays describe ``n`` texts as those of the examples, sorted by text.
        """
        weights = (1 + np.log(count)) * self.idf[term]
        weights *= self.idf[term] / np.sqrt(np.bincount(text, weights**2, minlength=n))[text]
        ends = np.searchsorted(text, np.arange(n + 1))
        for first in range(0, n, TOGETHER):
            last = min(first + TOGETHER, n)
            part = slice(ends[first], ends[last])
            column = self.column[term[part]]
            common = column >= 0
            left = np.zeros((last - first, self.dense.shape[1]))
            left[text[part][common] - first, column[common]] = weights[part][common]
            cosines = np.matmul(left, self.dense)
            for row in range(first, last):
                part = slice(ends[row], ends[row + 1])
                known = cosines[:, row - first].reshape(-1)[: self.size]
                yield self._best(known, term[part], weights[part], k)

    def _best(
        self, cosines: np.ndarray, term: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        rest = (self.column[term] < 0) & (term >= 0)
        term, weights = term[rest], weights[rest]
        lengths = self.lengths[term]
        at = np.repeat(self.ends[term] - np.cumsum(lengths), lengths) + np.arange(lengths.sum())
        products = self.logs[self.counts[at]] * np.repeat(weights, lengths)
        cosines = cosines + np.bincount(self.examples[at], products, minlength=self.size)
        cosines *= self.scale
        least = np.partition(cosines, -k)[-k] if self.size > k else 0.0
        # Rounding may part equal cosines, so all near the last place are compared.
        hits = np.nonzero((cosines > 0) & (cosines >= least - 1e-9))[0]
        best = hits[np.lexsort((hits, -cosines[hits].round(12)))[:k]]
        return best, cosines[best]


class NeighbourVote:
    """Calibrated vote of the nearest examples, beside the share of telling words.

    ``words`` are the index's terms, and ``telling`` marks those that speak for toxicity.
    """

    def __init__(
        self, index: ExampleIndex, words: pa.Array, ids: np.ndarray, labels: np.ndarray,
        telling: np.ndarray, k: int,
    ):
        self.index, self.words, self.ids, self.labels = index, words, ids, labels
        self.telling, self.k = telling, k
        self.base = labels.mean() if len(labels) else 0.0

    def judge(
        self, texts: pa.Array, own: Sequence[int] | None = None
    ) -> Iterator[tuple[list[float], np.ndarray, np.ndarray]]:
        """Both signals of each text, and its nearest examples with their cosines.

        ``own`` are the ids of texts that are examples and may not vote for themselves.
        """
        text, word, count, words = term_counts(texts)
        known = pc.fill_null(pc.index_in(words, value_set=self.words), -1).to_numpy()
        term, n = known[word], len(texts)
        total = np.bincount(text, count, minlength=n)
        telling = np.bincount(text, count * self.telling[term], minlength=n) / np.maximum(total, 1)
        more = self.k + (own is not None)
        for row, (found, cosines) in enumerate(self.index.nearest(text, term, count, n, more)):
            if own is not None:
                rest = self.ids[found] != own[row]
                found, cosines = found[rest], cosines[rest]
            found, cosines = found[: self.k], cosines[: self.k]
            signals = [self.share(found, cosines), float(np.log(telling[row] + 0.003))]
            yield signals, found, cosines

    def share(self, found: np.ndarray, cosines: np.ndarray) -> float:
        """Log odds of the vote; the base rate counts as one distant neighbour."""
        prior = 0.2
        share = (cosines @ self.labels[found] + prior * self.base) / (cosines.sum() + prior)
        share = min(max(share, 1e-6), 1 - 1e-6)
        return float(np.log(share / (1 - share)))


def telling_terms(toxic: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Which terms have mostly toxic texts, beyond chance, given their text counts."""
    z, n = 2.0, np.maximum(total, 1)
    share = toxic / n
    spread = z * np.sqrt(share * (1 - share) / n + z * z / (4 * n * n))
    return (share + z * z / (2 * n) - spread) / (1 + z * z / n) > 0.5


def document_frequencies(texts: DataFrame, words: pa.Array) -> tuple[np.ndarray, int]:
    """In how many of all texts each of ``words`` occurs, and the number of texts."""
    shared = texts.sparkSession.sparkContext.broadcast(words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        total = np.zeros(len(shared.value) + 1, np.int64)  # the last counts the texts
        for batch in chunked(batches, "text"):
            _, word, _, found = term_counts(batch.column("text"))
            known = pc.fill_null(pc.index_in(found, value_set=shared.value), -1).to_numpy()
            times = np.bincount(word, minlength=len(found))
            total[known[known >= 0]] += times[known >= 0]
            total[-1] += batch.num_rows
        term = np.nonzero(total)[0]
        yield {"term": term, "texts": total[term]}

    counts = map_arrow(texts, count, "term bigint, texts bigint").groupBy("term")
    rows = counts.agg(F.sum("texts").alias("texts")).toArrow()
    total = np.zeros(len(words) + 1, np.int64)
    total[rows["term"].to_numpy()] = rows["texts"].to_numpy()
    return total[:-1], int(total[-1])


def toxicity_scores(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    carry: Sequence[str] | None = None,
    neighbours: int = 10,
    max_examples: int = 20_000,
) -> DataFrame:
    """Score how toxic every whole text is, between 0 and 1.

    ``labels`` has ``id_col`` and ``label_col`` (1 toxic, 0 not; other values
    are ignored); only its rows teach anything. At most ``max_examples`` of
    them are used, so the index that every task receives is bounded. Returns,
    per row of ``docs``, the struct ``row`` of its columns (or of those in
    ``carry``), ``score``, ``predicted`` (1 from one half on) and ``evidence``:
    the nearest examples with their label and cosine. Words that no example has
    weigh as much as one found in a single document. Texts that share no word
    with any example, NULL and empty ones included, have no evidence; without
    any toxic example every score is near zero.
    """
    known = labels.where(F.col(label_col).isin(0, 1)).select(
        F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")
    )
    text = F.col(text_col).alias("text")
    keyed = docs.select(F.col(id_col).alias("id"), text)
    chosen = F.broadcast(bounded_sample(known, "id", max_examples))
    sample = stored(keyed.join(chosen, "id").select("id", "label", "text"), "examples")
    vote = _index(sample, docs.select(text), neighbours)
    shared = docs.sparkSession.sparkContext.broadcast(vote)
    weights = _calibrate(sample, shared)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        vote = shared.value
        for batch in chunked(batches, "text"):
            signals, evidence = [], []
            for signal, found, cosines in vote.judge(batch.column("text")):
                signals.append(signal)
                near = zip(vote.ids[found].tolist(), vote.labels[found].tolist(), cosines.tolist())
                evidence.append([{"example_id": i, "label": int(y), "cosine": c} for i, y, c in near])
            p = probability(logit(np.array(signals), weights))
            yield {
                "row": batch.column("row"),
                "text": batch.column("text") if texts_too else pa.nulls(batch.num_rows, pa.string()),
                "score": p,
                "predicted": (p >= 0.5).astype(np.int32),
                "evidence": evidence,
            }

    # The text stands beside the row's other columns, so that it travels once.
    names = list(carry or docs.columns)
    texts_too = text_col in names
    marker = F.lit(None).cast("string").alias(text_col)
    rows = docs.select(
        F.struct(*(marker if name == text_col else F.col(name) for name in names)).alias("row"), text
    )
    schema = StructType([rows.schema["row"]]).add("text", "string")
    schema = schema.add("score", "double").add("predicted", "integer")
    evidence = StructType.fromDDL(
        "evidence array<struct<example_id: bigint, label: int, cosine: double>>"
    )
    scored = map_arrow(rows, score, StructType([*schema, *evidence]))
    whole = F.struct(
        *(F.col("text").alias(name) if name == text_col else F.col(f"row.`{name}`") for name in names)
    )
    return scored.select(whole.alias("row"), "score", "predicted", "evidence")


def _index(sample: DataFrame, texts: DataFrame, k: int) -> NeighbourVote:
    """Index all words of the sampled texts, which the executors count."""

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in chunked(batches, "text"):
            text, word, count, words = term_counts(batch.column("text"))
            ends = pa.array(np.searchsorted(text, np.arange(batch.num_rows + 1)), pa.int32())
            yield {
                "id": batch.column("id"),
                "label": batch.column("label"),
                "print": batch.column("print"),
                "words": pa.ListArray.from_arrays(ends, words.take(pa.array(word))),
                "counts": pa.ListArray.from_arrays(ends, pa.array(count, pa.int32())),
            }

    schema = "id bigint, label int, print bigint, words array<string>, counts array<int>"
    marked = sample.select("id", "label", "text", F.xxhash64("text").alias("print"))
    rows = map_arrow(marked, reduce, schema).toArrow()
    # Entries are many, so they are kept in small types and the words are dropped early.
    ids, labels, prints = (rows[name].to_numpy() for name in ("id", "label", "print"))
    lengths = pc.list_value_length(rows["words"]).to_numpy()
    coded = _flat(rows["words"]).dictionary_encode()
    words = coded.chunk(0).dictionary if coded.num_chunks else pa.array([], pa.string())
    term = np.concatenate([np.zeros(0, np.int32), *(chunk.indices.to_numpy() for chunk in coded.chunks)])
    count = _flat(rows["counts"]).to_numpy()
    del rows, coded
    order = np.argsort(ids, kind="stable")
    number = np.empty(len(ids), np.int32)
    number[order] = np.arange(len(ids))
    example = np.repeat(number, lengths)
    ids, labels, prints = ids[order], labels[order].astype(float), prints[order]

    # A text that was copied often says no more about its words than one.
    once = np.zeros(len(labels), bool)
    once[np.unique(prints, return_index=True)[1]] = True
    total = np.bincount(term[once[example]], minlength=len(words))
    toxic = np.bincount(term[(once & (labels == 1))[example]], minlength=len(words))
    telling = np.append(telling_terms(toxic, total), False)

    frequencies, n = document_frequencies(texts, words)
    idf = np.log((n + 1) / (np.append(frequencies, 1) + 1)) + 1
    index = ExampleIndex(example, term, count, len(ids), idf)
    return NeighbourVote(index, words, ids, labels, telling, k)


def _flat(lists: pa.ChunkedArray) -> pa.ChunkedArray:
    return pa.chunked_array([pc.list_flatten(x) for x in lists.chunks], lists.type.value_type)


def _calibrate(sample: DataFrame, shared: Broadcast) -> np.ndarray:
    """Weights of both signals, from every example judged without itself."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in chunked(batches, "text"):
            judged = shared.value.judge(batch.column("text"), batch.column("id").to_pylist())
            signals = np.array([signal for signal, _, _ in judged])
            yield {"label": batch.column("label"), "near": signals[:, 0], "told": signals[:, 1]}

    rows = map_arrow(sample, judge, "label int, near double, told double").toArrow()
    signals = np.column_stack([rows["near"].to_numpy(), rows["told"].to_numpy()])
    return fit_logistic(signals, rows["label"].to_numpy())


def is_held_out(doc_id: str):
    """Documents kept away from training: a fifth, by the checksum of their id."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def documents_by_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels outside the held-out fifth."""
    labels = table_scan(spark, base_dir, "labels", ["doc_id", "toxic"])
    docs = table_scan(spark, base_dir, "documents", ["doc_id", "text"])
    scored = toxicity_scores(docs, labels.where(~is_held_out("doc_id")), carry=["doc_id"])
    return scored.select(
        "row.doc_id", is_held_out("row.doc_id").alias("held_out"), "score", "predicted", "evidence"
    )
