"""Quality scores by co-training a text classifier and a metadata classifier.

Both views start from the labelled sample. In every round each view labels all
unlabelled documents it is sure of, and the other view learns from them. The
labelled rows that neither view learned from calibrate and combine the two.
Tasks only send the sums that a step of the fit needs, whose size does not depend
on the number of documents; scoring is one pass over all documents without a shuffle.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from grainwise.llm.models import (
    bounded_sample,
    fit_logistic,
    logit,
    newton_step,
    probability,
    slopes,
)
from grainwise.llm.storage import chunked, map_arrow, stored
from grainwise.sources.tables import table_scan

#: Each ASCII symbol counts on its own; letters, digits and other bytes count as groups.
_GROUPS = [
    [b for b in range(256) if chr(b).islower() and b < 128],
    [b for b in range(256) if chr(b).isupper() and b < 128],
    [b for b in range(256) if chr(b).isdigit() and b < 128],
    list(range(128, 256)),
    *[[b] for b in range(9, 127) if not chr(b).isalnum() and (b < 14 or b > 31)],
]
BUCKETS = 32  # hashed values per metadata column
VIEWS = ("text", "metadata")


def text_features(text: bytes | None) -> np.ndarray:
    """Shares of character groups, repetition, and lengths of a whole text."""
    text = text or b""
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256) / max(len(text), 1)
    words = text.split()
    n = max(len(words), 1)
    repeated = sum(map(eq, words, words[1:])) / n
    distinct = len(set(words)) / n
    shares = np.sqrt([counts[group].sum() for group in _GROUPS])
    lengths = [np.log1p(len(text)) / 10, min(len(text) / n, 40) / 10]
    return np.concatenate([shares * 4, [4 * repeated, distinct, distinct * lengths[0], *lengths]])


def metadata_features(length: int | None, *values: str | None) -> np.ndarray:
    """Logarithm of the recorded length and hashed indicators of the other columns."""
    out = np.zeros(1 + BUCKETS * len(values))
    out[0] = np.log1p(max(length or 0, 0)) / 10
    for i, value in enumerate(values):
        out[1 + i * BUCKETS + zlib.crc32(str(value).encode()) % BUCKETS] = 1
    return out


@dataclass
class CoTrained:
    """Weights of both views and of their combination."""

    text: np.ndarray
    metadata: np.ndarray
    combined: np.ndarray

    def scores(self, text: np.ndarray, metadata: np.ndarray) -> tuple[np.ndarray, ...]:
        """Probability of good quality: combined, by text alone, by metadata alone."""
        views = np.column_stack([logit(text, self.text), logit(metadata, self.metadata)])
        return tuple(map(probability, (logit(views, self.combined), views[:, 0], views[:, 1])))


def co_train(
    measured: DataFrame, widths: Sequence[int], max_labelled: int, rounds: int, sure: float
) -> CoTrained:
    """Fit both views on the features of all documents.

    ``measured`` has ``label`` (1, 0 or NULL), ``text`` and ``metadata``. Every
    third labelled row is kept for the combination.
    """
    order = (F.xxhash64("text", "metadata"), "label")
    # One labelled id may stand in any number of rows.
    known = measured.where("label IS NOT NULL").orderBy(*order).limit(max_labelled).toArrow()
    labels = known.column("label").to_numpy()
    views = _views(known, widths)
    learned = np.arange(len(labels)) % 3 > 0
    weights = [fit_logistic(view[learned], labels[learned]) for view in views]
    free = measured.where("label IS NULL").select("text", "metadata")
    for _ in range(rounds):
        taught = _exchange(free, widths, weights, sure)
        for i, (count, slope, curve) in enumerate(taught):
            own = slopes(views[i][learned], labels[learned], weights[i])
            # However many they are, pseudo-labels weigh as much as the labelled rows.
            share = learned.sum() / max(count, 1)
            stepped, _ = newton_step(weights[i], own[0] + share * slope, own[1] + share * curve)
            # Tasks finish in any order, which changes the last digits of their sums.
            weights[i] = stepped.round(9)
    both = np.column_stack([logit(view, fitted) for view, fitted in zip(views, weights)])
    return CoTrained(*weights, fit_logistic(both[~learned], labels[~learned]))


def _views(rows: pa.RecordBatch | pa.Table, widths: Sequence[int]) -> list[np.ndarray]:
    """Feature matrices of both views."""
    values = [pc.list_flatten(rows.column(name)) for name in VIEWS]
    return [np.asarray(v, float).reshape(-1, width) for v, width in zip(values, widths)]


def _exchange(
    free: DataFrame, widths: Sequence[int], weights: list[np.ndarray], sure: float
) -> list[tuple[float, np.ndarray, np.ndarray]]:
    """What each view learns from the documents that the other is sure of.

    Per view: their number, and the first and second derivatives of its loss.
    """
    sizes = [1 + len(w) + len(w) ** 2 for w in weights]

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        sums = [np.zeros(size) for size in sizes]
        for batch in batches:
            views = _views(batch, widths)
            guesses = [probability(logit(view, w)) for view, w in zip(views, weights)]
            for total, view, w, p in zip(sums, views, weights, guesses[::-1]):
                told = (p >= sure) | (p <= 1 - sure)
                slope, curve = slopes(view[told], p[told] >= 0.5, w)
                total += np.concatenate([[told.sum()], slope, curve.ravel()])
        yield {"cell": np.arange(sum(sizes)), "value": np.concatenate(sums)}

    cells = map_arrow(free, learn, "cell int, value double").groupBy("cell").agg(F.sum("value"))
    found = cells.toArrow()
    values = np.zeros(sum(sizes))
    values[found.column(0).to_numpy()] = found.column(1).to_numpy()
    parts = np.split(values, [sizes[0]])
    return [
        (v[0], v[1 : len(w) + 1], v[len(w) + 1 :].reshape(len(w), -1)) for v, w in zip(parts, weights)
    ]


def quality_scores(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    length_col: str = "n_chars",
    metadata_cols: Sequence[str] = ("lang", "source"),
    label_col: str = "quality",
    carry: Sequence[str] | None = None,
    max_labelled: int = 10_000,
    rounds: int = 3,
    sure: float = 0.97,
) -> DataFrame:
    """Score the quality of every document between 0 and 1.

    ``labels`` has ``id_col`` and ``label_col`` (1 good, 0 bad; other values
    are ignored; a document with both counts as bad). At most ``max_labelled`` labels
    are used; all other documents are unlabelled ones, and in each of the ``rounds``
    every one of them that a view scores ``sure`` or more, for either label, teaches
    the other view. Returns, per row of ``docs``, the struct ``row`` of its columns
    (or of those in ``carry``), ``score``, ``text_score``,
    ``metadata_score`` and ``kept``, true from a score of one half on. NULL
    texts count as empty and NULL metadata as a value of its own. Without
    labels every score is one half and all documents are kept.
    """
    metadata = [F.col(c).cast("string").alias(f"m{i}") for i, c in enumerate(metadata_cols)]
    views = len(metadata)
    inputs = [
        F.col(text_col).cast("binary").alias("text"),
        F.col(length_col).cast("bigint").alias("length"),
        *metadata,
    ]

    def features(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        columns = [batch.column(f"m{i}").to_pylist() for i in range(views)]
        return (
            np.array([text_features(x) for x in batch.column("text").to_pylist()]),
            np.array(
                [metadata_features(*x) for x in zip(batch.column("length").to_pylist(), *columns)]
            ),
        )

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in chunked(batches, "text"):
            text, other = features(batch)
            yield {"label": batch.column("label"), "text": list(text), "metadata": list(other)}

    known = labels.where(F.col(label_col).isin(0, 1)).select(
        F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label")
    )
    # At most max_labelled ids and labels are broadcast.
    chosen = bounded_sample(known, "id", max_labelled).groupBy("id").agg(F.min("label").alias("label"))
    inputs_by_id = docs.select(F.col(id_col).alias("id"), *inputs)
    labelled = inputs_by_id.join(F.broadcast(chosen), "id", "left").drop("id")
    measured = map_arrow(labelled, measure, "label double, text array<float>, metadata array<float>")
    widths = (len(text_features(b"")), len(metadata_features(0, *metadata_cols)))
    model = co_train(stored(measured, "quality-features"), widths, max_labelled, rounds, sure)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in chunked(batches, "text"):
            names = ("score", "text_score", "metadata_score")
            scores = dict(zip(names, model.scores(*features(batch))))
            yield {"row": batch.column("row"), "kept": scores["score"] >= 0.5} | scores

    rows = docs.select(F.struct(*(carry or docs.columns)).alias("row"), *inputs)
    schema = StructType([rows.schema["row"]])
    for name in ("score", "text_score", "metadata_score"):
        schema = schema.add(name, "double")
    return map_arrow(rows, score, schema.add("kept", "boolean"))


def documents_by_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document."""
    scored = quality_scores(
        table_scan(spark, base_dir, "documents"),
        table_scan(spark, base_dir, "labels", ["doc_id", "quality"]),
        carry=["doc_id"],
    )
    return scored.select("row.doc_id", "score", "text_score", "metadata_score", "kept")
