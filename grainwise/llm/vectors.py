"""Near-duplicate embeddings by Euclidean hashing and exact cosine checks.

Random projections of the unit vectors, shifted and cut into steps of fixed
width, put near vectors into the same bucket of at least one table with the
stated probability. Within a bucket every pair is checked exactly. Buckets with
many vectors are split into blocks, and pairs of blocks are compared by
different tasks. Pairs are never written out: tasks return how many partners
each vector has, and just enough links to keep every group connected.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from grainwise.llm.components import connected_components
from grainwise.llm.storage import map_arrow, stored
from grainwise.sources.tables import table_scan

WIDTH = 2.0  # of a projection's steps, in units of the vectors' length
BLOCK = 2_048  # vectors of one bucket that a task compares at a time


def collision(distance: float) -> float:
    """Chance that one projection puts two points of this distance into one step."""
    c = WIDTH / distance
    tail = math.erfc(c / math.sqrt(2))
    return 1 - tail - 2 / (math.sqrt(2 * math.pi) * c) * (1 - math.exp(-c * c / 2))


def table_sizes(vectors: int, cosine: float, recall: float) -> tuple[int, int]:
    """Projections per table and number of tables.

    Unrelated vectors are about sqrt(2) apart. Projections grow with the
    logarithm of the number of vectors, so a bucket gathers few of them at any
    size; tables are added until a pair at the threshold is found with ``recall``.
    """
    projections = math.log(max(vectors, 2) / 32) / -math.log(collision(math.sqrt(2)))
    projections = max(12, math.ceil(projections))
    found = collision(math.sqrt(2 - 2 * cosine)) ** projections
    return projections, math.ceil(math.log(1 - recall) / math.log(1 - found))


class Tables:
    """The projections of all tables for vectors of one length."""

    def __init__(self, dimensions: int, projections: int, tables: int, seed: int = 7):
        random = np.random.default_rng([seed, dimensions])
        self.shape = (tables, projections)
        self.directions = random.standard_normal((dimensions, tables * projections))
        self.shifts = random.uniform(0, WIDTH, tables * projections)
        self.mixers = random.integers(1, 1 << 62, projections) * 2 + 1

    def buckets(self, units: np.ndarray, tables: int | None = None) -> np.ndarray:
        """Bucket of every vector in the first tables, or in all; one row per vector."""
        tables = self.shape[0] if tables is None else tables
        used = slice(tables * self.shape[1])
        steps = np.floor((units @ self.directions[:, used] + self.shifts[used]) / WIDTH)
        steps = steps.astype(np.int64).reshape(len(units), tables, self.shape[1])
        return (steps * self.mixers).sum(axis=2)


def _units(matrix: np.ndarray) -> np.ndarray:
    """Vectors of length one in double precision, also from very long or short ones."""
    matrix = matrix.astype(np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _runs(values: np.ndarray) -> list[tuple[int, int]]:
    """Start and end of every run of equal values."""
    edges = [0, *(np.nonzero(values[1:] != values[:-1])[0] + 1).tolist(), len(values)]
    return list(zip(edges, edges[1:])) if len(values) else []


def _spanning_links(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> list[tuple]:
    """Few links that connect the same vectors as all links of a matrix do."""
    rows, columns = linked.any(axis=1).nonzero()[0], linked.any(axis=0).nonzero()[0]
    linked = linked[np.ix_(rows, columns)]
    links = []
    free_rows, free_columns = np.ones(len(rows), bool), np.ones(len(columns), bool)
    while free_rows.any():
        # Grow a tree from one row: its columns, their other rows, and so on.
        front = [int(free_rows.argmax())]
        free_rows[front] = False
        while front:
            row = front.pop()
            for column in np.nonzero(linked[row] & free_columns)[0]:
                links.append((left[rows[row]], right[columns[column]]))
                free_columns[column] = False
                more = np.nonzero(linked[:, column] & free_rows)[0]
                links += [(left[rows[other]], right[columns[column]]) for other in more]
                free_rows[more] = False
                front += more.tolist()
    return links


def near_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    cosine: float = 0.9,
    recall: float = 0.95,
) -> DataFrame:
    """Link vectors whose cosine is at least ``cosine``, in double precision.

    A pair exactly at the threshold is found with probability ``recall``, a
    nearer one more surely; no pair below it is ever linked. Returns one row per
    input row: ``vec_id``, ``n_links`` (other rows linked directly),
    ``component_id`` (smallest id reachable by links) and ``kept``, true where
    both ids agree. Vectors that are NULL, zero or empty, or that hold NULL or
    non-finite components, link with nothing, and vectors link only with others
    of their length. Of rows that share an id only the first usable vector, in the
    order of components, is compared; all get its result. Rows without an id are
    left out.
    """
    ids = F.col(id_col).cast("bigint").alias("vec_id")
    every = vectors.where(F.col(id_col).isNotNull()).select(ids)
    # Vectors travel in the precision they came in, and are made unit vectors in the tasks.
    single = vectors.schema[vector_col].dataType == ArrayType(FloatType())
    kind, element = (np.float32, "float") if single else (np.float64, "double")
    clean = (
        vectors.select(ids, F.col(vector_col).cast(f"array<{element}>").alias("v"))
        .where(F.col("vec_id").isNotNull() & (F.size("v") > 0))
        .where(F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
        .where(F.exists("v", lambda x: x != 0))
        .groupBy("vec_id")
        .agg(F.min("v").alias("v"))
    )
    projections, tables = table_sizes(clean.count(), cosine, recall)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        known: dict[int, Tables] = {}
        for batch in batches:
            lengths = np.asarray(batch.column("v").value_lengths())
            for size in np.unique(lengths).tolist():
                part = batch.filter(pa.array(lengths == size))
                matrix = part.column("v").flatten().to_numpy().reshape(-1, size)
                if size not in known:
                    known[size] = Tables(size, projections, tables)
                yield {
                    "vec_id": part.column("vec_id"),
                    "size": np.full(len(matrix), size),
                    "vector": [row.tobytes() for row in matrix],
                    "buckets": list(known[size].buckets(_units(matrix))),
                }

    schema = "vec_id bigint, size bigint, vector binary, buckets array<bigint>"
    hashes = stored(map_arrow(clean, hashed, schema), "hashed-vectors")
    placed = hashes.select(
        "vec_id", "size", F.posexplode("buckets").alias("table", "bucket")
    )
    shared = (
        placed.groupBy("size", "table", "bucket")
        .agg(F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .withColumn("parts", F.ceil(F.col("n") / BLOCK).cast("int"))
        .drop("n")
    )
    # A vector of part p meets those of part q in the cell (p, q), p <= q.
    part = F.pmod(F.xxhash64("vec_id"), "parts").cast("int")
    cells = (
        hashes.select("vec_id", "size", "vector", F.posexplode("buckets").alias("table", "bucket"))
        .join(shared, ["size", "table", "bucket"])
        .withColumn("part", part)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumn("cell", F.struct(F.least("part", "other"), F.greatest("part", "other")))
        .withColumn("alone", F.col("part") == F.col("other"))
        .select("size", "table", "bucket", "cell", "alone", "part", "vec_id", "vector")
    )
    group = ["size", "table", "bucket", "cell"]
    sorted_cells = (
        cells.repartition(*group)
        .sortWithinPartitions(*group, "part")
        .select("size", "table", "alone", "part", "vec_id", "vector", F.xxhash64(*group).alias("group"))
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        known: dict[int, Tables] = {}
        held: list[list[np.ndarray]] = []
        for batch in batches:
            # Most groups are small, so vectors are unpacked for a whole batch at once.
            names = ("group", "size", "table", "alone", "part", "vec_id")
            columns = [batch.column(n).to_numpy(zero_copy_only=False) for n in names]
            groups, sizes = columns[:2]
            for first, last in _runs(sizes):
                cells = batch.column("vector").slice(first, last - first).to_pylist()
                vectors = np.frombuffer(b"".join(cells), kind).reshape(len(cells), -1)
                units = _units(vectors)
                for start, end in _runs(groups[first:last]):
                    piece = [c[first + start : first + end] for c in columns] + [units[start:end]]
                    if held and held[0][0][0] != piece[0][0]:
                        yield from links(held, known)
                        held = []
                    held.append(piece)
        if held:
            yield from links(held, known)

    def links(held: list[list[np.ndarray]], known: dict[int, Tables]) -> Iterator[dict]:
        whole = held[0] if len(held) == 1 else [np.concatenate(c) for c in zip(*held)]
        _, sizes, numbers, alones, parts, ids, matrix = whole
        size, table, alone = int(sizes[0]), int(numbers[0]), bool(alones[0])
        cut = int(np.searchsorted(parts, parts[0], "right"))
        a, b = (slice(0, cut), slice(0, cut)) if alone else (slice(0, cut), slice(cut, None))
        linked = matrix[a] @ matrix[b].T >= cosine
        if alone:
            linked &= ~np.tri(cut, dtype=bool)
        if not linked.any():
            return
        if table:
            # A pair counts in the first table that brings it together.
            sides = linked.any(axis=1).nonzero()[0], linked.any(axis=0).nonzero()[0]
            fresh = linked[np.ix_(*sides)]
            if size not in known:
                known[size] = Tables(size, projections, tables)
            index = known[size]
            earlier = [index.buckets(matrix[x][hit], table) for x, hit in zip((a, b), sides)]
            for left, right in zip(*(buckets.T for buckets in earlier)):
                fresh &= left[:, None] != right
            linked[np.ix_(*sides)] = fresh
        counts = np.zeros(len(ids), np.int64)
        counts[a] += linked.sum(axis=1)
        counts[b] += linked.sum(axis=0)
        hit = np.nonzero(counts)[0]
        pairs = _spanning_links(linked, ids[a], ids[b])
        yield {
            "vec_id": [*ids[hit], *(x for x, _ in pairs)],
            "n": [*counts[hit], *[0] * len(pairs)],
            "other": [*[None] * len(hit), *(x for _, x in pairs)],
        }

    found = stored(map_arrow(sorted_cells, compare, "vec_id bigint, n bigint, other bigint"), "links")
    counts = found.groupBy("vec_id").agg(F.sum("n").alias("n_links"))
    groups = connected_components(found.where("other IS NOT NULL"), "vec_id", "other")
    component = F.coalesce("component", "vec_id")
    return (
        every.join(counts, "vec_id", "left")
        .join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
        .select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
            component.alias("component_id"),
            (F.col("vec_id") == component).alias("kept"),
        )
    )


def embeddings_near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and groups of all embeddings with a cosine of at least 0.9."""
    return near_vectors(table_scan(spark, base_dir, "embeddings", ["vec_id", "embedding"]))
