"""Queries over a model at several grains, and second-level aggregation.

Non-additive measures (ratios, distinct counts, averages) are never rebuilt
by summing finer results; each grain is evaluated from the rows. Only the
literal second-level arithmetic of ``reaggregate`` does otherwise, on request.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grainwise.operators.measures import ratio_sql
from grainwise.operators.model import MetricModel
from grainwise.sources.stored import publish_stored


def metric_total(model: MetricModel, measures: Sequence[str]) -> DataFrame:
    """One grand-total row, even over no rows."""
    return model.query([], measures)


def metric_by(model: MetricModel, dims: Sequence, measures: Sequence, **kwargs) -> DataFrame:
    """Measures at the grain of ``dims``."""
    return model.query(dims, measures, **kwargs)


def metric_where(model: MetricModel, dims: Sequence, measures: Sequence, where: str) -> DataFrame:
    """Filter on dimensions before aggregating; the filtered one need not be output."""
    return model.query(dims, measures, where=where)


def metric_by_time(
    model: MetricModel, date_dim: str, grain: str, measures: Sequence, name: str | None = None
) -> DataFrame:
    """Measures by a truncated date dimension (``grain`` as in ``trunc``)."""
    alias = name or f"{date_dim}_{grain.lower()}"
    return model.query([(alias, f"trunc(`{date_dim}`, '{grain}')")], measures)


def metric_dataset(
    model: MetricModel, dims: Sequence, measures: Sequence, derived: dict[str, str]
) -> DataFrame:
    """Wide dataset plus labels computed from the grouped dimensions."""
    return model.query(dims, measures, derived=derived)


def metric_subtotals(
    model: MetricModel,
    row_dims: Sequence,
    col_dims: Sequence,
    measures: Sequence,
    level_column: str = "grouping_level",
) -> DataFrame:
    """Cells, row totals, column totals and the grand total in one pass.

    The level column is ``grouping_id()`` over ``row_dims + col_dims``: 0 for
    cells, and a bit set for each dimension rolled up, so a subtotal is told
    apart from a NULL dimension value.
    """
    return model.query(
        [*row_dims, *col_dims], measures, grouping="cube", level_column=level_column
    )


def materialize_summary(
    model: MetricModel,
    dims: Sequence,
    measures: Sequence,
    base_dir: str,
    name: str,
    small_groups: bool = False,
) -> DataFrame:
    """Store a model query as the current version of ``name``, and return it read back.

    Column metadata (display names, formats, additivity) is kept in the
    Parquet schema, so a later roll-up can still refuse parts that do not
    add up.
    """
    summary = model.query(dims, measures, small_groups=small_groups)
    return publish_stored(summary.sparkSession, base_dir, name, {name: summary})[name]


def reaggregate(dataset: DataFrame, dims: Sequence[str], aggs: dict[str, str]) -> DataFrame:
    """Second-level aggregates taken literally over a dataset's columns.

    ``aggs`` maps an output name to ``SUM(col)``, ``AVG(col)`` or ``COUNT(col)``.
    Summing a ratio this way is usually wrong; it exists to reproduce tiles
    that did exactly that.
    """
    cols = [F.expr(e).alias(n) for n, e in aggs.items()]
    return dataset.groupBy(*dims).agg(*cols) if dims else dataset.agg(*cols)


def rollup_ratio(
    summary: DataFrame,
    dims: Sequence[str],
    ratios: dict[str, tuple[str, str]],
    carry: Sequence[str] = (),
    cube: bool = False,
    level_column: str = "grouping_level",
) -> DataFrame:
    """Correct ratios at a coarser grain from stored additive parts.

    ``ratios`` maps an output name to (numerator column, denominator column).
    Parts whose column metadata marks them non-additive are refused, since
    their sum is not the total. ``carry`` lists additive columns to sum along.
    With ``cube`` every subtotal of ``dims`` is produced too, tagged with a
    ``grouping_id()`` level column.
    """
    parts = {c for pair in ratios.values() for c in pair} | set(carry)
    for c in parts:
        meta = summary.schema[c].metadata
        if meta.get("additive") is False:
            raise ValueError(f"column {c!r} does not add up and cannot be rolled up")
    ordered = sorted(parts, key=list(summary.columns).index)
    # A rolled-up part keeps the part's type: it is the same total the rows give.
    sums = [F.sum(c).cast(summary.schema[c].dataType).alias(c) for c in ordered]
    levels: list[Column] = []
    if cube and dims:
        sums.append(F.grouping_id().cast("int").alias(level_column))
        levels = [F.col(level_column)]
        grouped = summary.cube(*dims).agg(*sums)
    elif dims:
        grouped = summary.groupBy(*dims).agg(*sums)
    else:
        grouped = summary.agg(*sums)
    return grouped.select(
        *dims,
        *levels,
        *[F.col(c) for c in ordered],
        *[F.expr(ratio_sql(n, d)).alias(name) for name, (n, d) in ratios.items()],
    )


# Aggregates a BI client may wrap around a measure, and those refused because
# no single measure value answers them.
PASS_THROUGH_AGGS = {"sum", "avg", "min", "max", "count", "any_value", "first", "last"}
REFUSED_AGGS = {
    "stddev",
    "stddev_samp",
    "stddev_pop",
    "std",
    "variance",
    "var_samp",
    "var_pop",
    "median",
    "percentile",
    "percentile_approx",
    "percentile_cont",
    "percentile_disc",
    "approx_percentile",
    "mode",
}
_WRAPPED = re.compile(r"^\s*([A-Za-z_]+)\s*\(\s*(DISTINCT\s+)?`?([^`()]+?)`?\s*\)\s*$", re.I)


def measure_aware_agg(model: MetricModel, dims: Sequence[str], aggs: Sequence[str]) -> DataFrame:
    """An ordinary aggregate asked of a measure yields the measure itself.

    ``aggs`` are texts such as ``SUM(total_billed)`` or ``AVG(payment_rate)``;
    each returns the named measure at the grain of ``dims``. A distinct count,
    deviation, variance, median or percentile of a measure is refused.
    """
    names = []
    for text in aggs:
        m = _WRAPPED.match(text)
        if not m:
            raise ValueError(f"{text!r} is not an aggregate of a measure")
        func, distinct, ref = m.group(1).lower(), m.group(2), m.group(3).strip()
        if distinct or func in REFUSED_AGGS:
            raise ValueError(f"{text!r}: this aggregate of a measure has no single answer")
        if func not in PASS_THROUGH_AGGS:
            raise ValueError(f"{text!r}: unsupported aggregate {func!r}")
        if not model.is_measure(ref):
            raise ValueError(f"{text!r}: {ref!r} is not a measure")
        names.append(model.canonical(ref))
    return model.query(dims, names)


def pivot_matrix(
    df: DataFrame,
    rows: Sequence[str],
    column: str | Column,
    values: Sequence[str],
    sums: dict[str, str],
) -> DataFrame:
    """``groupBy(rows).pivot(column, values)`` over sums of additive columns.

    Output columns are ``<value>_<name>``; fixing ``values`` spares Spark the
    extra job that finds the distinct pivot values.
    """
    key = F.col(column) if isinstance(column, str) else column
    keyed = df.withColumn("__pivot", key)
    out = (
        keyed.groupBy(*rows)
        .pivot("__pivot", list(values))
        .agg(*[F.sum(src).alias(name) for name, src in sums.items()])
    )
    if len(sums) == 1:
        # Spark names single-aggregate pivot columns by value alone.
        (name,) = sums
        out = out.withColumnsRenamed({v: f"{v}_{name}" for v in values})
    return out
