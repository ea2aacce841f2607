"""Exact top-k inner products of integer vectors by MaxScore.

Every component is a term, and its value in each vector is that vector's
posting. For a query, a term's bound is the largest product it can add in a
shard of vectors. The terms of smallest bounds that together stay below the score
to beat are non-essential: scores are accumulated over the essential terms for
all vectors, then the others are probed, largest bound first, only for vectors
that can still compete. Each shard starts with its longest vectors, whose scores
give the first score to beat. Shards are searched on their own and their best rows
merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grainwise.llm.storage import map_arrow, stored
from grainwise.sources.tables import table_scan

SHARD = 8_192  # vectors in one packed row
FIRST = 256  # vectors of a shard that are scored in full
PROBE = 8  # non-essential terms probed at a time
EXACT = 2**53  # whole numbers below this are exact as doubles


class Shard:
    """Vectors of one length as one posting array per component.

    ``read`` counts the postings that queries have read.
    """

    def __init__(self, ids: np.ndarray, values: np.ndarray):
        length = np.square(values.astype(np.float64)).sum(axis=1)
        order = np.lexsort((ids, -length))
        self.ids, self.postings = ids[order], np.ascontiguousarray(values[order].T)
        self.largest, self.smallest = self.postings.max(axis=1), self.postings.min(axis=1)
        # Products of doubles are several times faster than those of integers.
        self.doubles = self.postings.astype(np.float64)
        self.reach = float(np.abs(self.doubles).max(initial=0))
        self.read = 0

    def top(self, own: int, query: np.ndarray, k: int, to_beat: float) -> tuple[np.ndarray, ...]:
        """Ids and scores of the best ``k`` other vectors that reach ``to_beat``.

        Equal scores go to the smaller id; an id that repeats counts once, with its
        best score.
        """
        exact = self.reach * float(np.abs(query.astype(np.float64)).sum()) < EXACT
        postings = self.doubles if exact else self.postings
        query = query.astype(np.float64 if exact else object)
        first = np.nonzero(self.ids[:FIRST] != own)[0]
        first_scores = self._add(query, postings, slice(None), slice(0, FIRST))[first]
        found = _best(self.ids[first], first_scores, k)
        if len(found) == k:
            to_beat = max(to_beat, first_scores[found[-1]])

        bounds = np.maximum(query * self.largest, query * self.smallest)
        terms = np.argsort(bounds, kind="stable")
        # What the terms up to each place can add together.
        sums = np.append(0, np.cumsum(bounds[terms]))
        left = int(np.argmax(np.append(sums[1:] >= to_beat, True)))
        scores = self._add(query, postings, terms[left:], slice(FIRST, None))
        alive = FIRST + np.arange(len(scores))
        competitive = (self.ids[alive] != own) & (scores + sums[left] >= to_beat)
        alive, scores = alive[competitive], scores[competitive]
        while left and len(alive):
            probed = terms[max(left - PROBE, 0) : left]
            scores = scores + self._add(query, postings, probed, alive)
            left -= len(probed)
            competitive = scores + sums[left] >= to_beat
            alive, scores = alive[competitive], scores[competitive]

        every = np.append(first, alive)
        scores = np.append(first_scores, scores)
        best = _best(self.ids[every], scores, k)
        best = best[scores[best] >= to_beat]
        return self.ids[every[best]], scores[best].astype(np.int64)

    def _add(self, query, postings, terms, vectors) -> np.ndarray:
        """What some terms add to the scores of some vectors."""
        chosen = postings[terms][:, vectors]
        self.read += chosen.size
        return query[terms] @ chosen


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` best scores of different ids, best first."""
    order = np.lexsort((ids, -scores))
    _, seen = np.unique(ids[order], return_index=True)
    return order[np.sort(seen)[:k]]


def top_inner_products(
    vectors: DataFrame,
    is_query: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    scale: int = 1024,
    k: int = 10,
) -> DataFrame:
    """The ``k`` vectors of highest inner product for every row where ``is_query`` holds.

    Components become ``floor(scale * x)``; scores are exact. Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller
    id, and a query meets every row but those with its own id. Rows that share an id
    count as one, with the best score of any of them. Vectors that are
    NULL or empty, hold NULL or non-finite components or lack an id take no part,
    and vectors of different lengths do not meet. Queries and candidates meet in
    packed blocks of thousands of rows, so the number of block pairs, not of rows,
    passes through the join.
    """
    x = F.col(vector_col).cast("array<double>")
    clean = (
        vectors.select(F.col(id_col).cast("bigint").alias("vec_id"), x.alias("v"), is_query.alias("q"))
        .where(F.col("vec_id").isNotNull() & (F.size("v") > 0))
        .where(F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            lengths = np.asarray(batch.column("v").value_lengths())
            for size in np.unique(lengths).tolist():
                part = batch.filter(pa.array(lengths == size))
                values = part.column("v").flatten().to_numpy().reshape(-1, size)
                values = np.floor(values * scale).astype(np.int64)
                ids = part.column("vec_id").to_numpy()
                for start in range(0, len(ids), SHARD):
                    rows = slice(start, start + SHARD)
                    yield {
                        "size": [size],
                        "ids": [ids[rows].tobytes()],
                        "values": [values[rows].tobytes()],
                    }

    schema = "size bigint, ids binary, values binary"
    shards = map_arrow(clean.select("vec_id", "v"), pack, schema)
    queries = clean.where("q").select("vec_id", "v")
    blocks = stored(map_arrow(queries, pack, schema), "query-blocks").select(
        F.col("size").alias("q_size"), F.col("ids").alias("q_ids"), F.col("values").alias("q_values")
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        # The score to beat for a query carries over to the task's next shards.
        to_beat: dict[int, float] = {}
        for batch in batches:
            for row in batch.to_pylist():
                if row["size"] != row["q_size"]:
                    continue
                shard = Shard(*_unpack(row["ids"], row["values"], row["size"]))
                out: dict = {"query_id": [], "vec_id": [], "score": []}
                for own, query in zip(*_unpack(row["q_ids"], row["q_values"], row["size"])):
                    least = to_beat.get(own, -np.inf)
                    ids, scores = shard.top(own, query, k, least)
                    if len(ids) == k:
                        to_beat[own] = max(least, scores[-1])
                    out["query_id"] += [own] * len(ids)
                    out["vec_id"] += ids.tolist()
                    out["score"] += scores.tolist()
                yield out

    found = map_arrow(
        shards.crossJoin(blocks), search, "query_id bigint, vec_id bigint, score bigint"
    )
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (
        found.groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def _unpack(ids: bytes, values: bytes, size: int) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(ids, np.int64), np.frombuffer(values, np.int64).reshape(-1, size)


def embeddings_top_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten best matches for every hundredth embedding among all others."""
    vectors = table_scan(spark, base_dir, "embeddings", ["vec_id", "embedding"])
    return top_inner_products(vectors, F.col("vec_id") % 100 == 0)
