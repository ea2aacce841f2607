"""Report queries: the data behind dashboard tiles, charts, tables and slicers.

Counters and charts of non-additive measures go back to the model at the
displayed grain. Charts of additive totals may read a dataset's columns.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grainwise.functions.formats import display_text
from grainwise.operators.model import MetricModel


def kpi_cards(model: MetricModel, measures: Sequence) -> DataFrame:
    """All counters of a page as one row."""
    return model.query([], measures)


def monthly_series(
    dataset: DataFrame,
    date: str | Column,
    value: str,
    out_date: str = "month",
    out_value: str | None = None,
    agg: str = "sum",
) -> DataFrame:
    """Monthly totals of an additive column (or a row count with ``agg='count'``).

    ``date`` may be a DATE column or a Column that yields one, such as a
    parsed text timestamp; rows whose month is NULL form one NULL row.
    """
    d = F.col(date) if isinstance(date, str) else date
    month = F.trunc(d.cast("date"), "MM").alias(out_date)
    name = out_value or value
    measure = F.count(F.lit(1)) if agg == "count" else F.sum(value)
    return dataset.groupBy(month).agg(measure.alias(name))


def category_breakdown(
    dataset: DataFrame, dim: str, value: str | None, out_value: str | None = None
) -> DataFrame:
    """Total per category for bars and pies; ``value=None`` counts rows."""
    name = out_value or value or "row_count"
    measure = F.count(F.lit(1)) if value is None else F.sum(value)
    return dataset.groupBy(dim).agg(measure.alias(name))


def measure_scatter(model: MetricModel, dim: str, x: str, y: str, size: str) -> DataFrame:
    """Three measures per member, each at the member's grain."""
    return model.query([dim], [x, y, size])


def detail_table(dataset: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows as they are: no grouping, duplicates kept."""
    return dataset.select(*columns)


def slicer_options(
    dataset: DataFrame, field: str | Column, name: str, other_filters: Column | None = None
) -> DataFrame:
    """Each value of a field with the count of dataset rows passing the other filters."""
    f = F.col(field) if isinstance(field, str) else field
    count = F.count(F.lit(1)) if other_filters is None else F.count_if(other_filters)
    return dataset.groupBy(f.alias(name)).agg(count.alias("row_count"))


def slicer_panel(dataset: DataFrame, selections: Mapping[str, Sequence]) -> DataFrame:
    """Options of several slicers while all of them are set.

    ``selections`` maps each slicer's column to its chosen values; none chosen
    lets every row pass. ``associated_rows`` counts an option's rows that pass the
    other slicers. The dataset is read once and counted per combination of values.
    """
    counted = dataset.groupBy(*selections).agg(F.count(F.lit(1)).alias("rows"))
    chosen = {
        c: F.coalesce(F.col(c).isin(list(values)), F.lit(False)) for c, values in selections.items()
    }
    panels = []
    for field in selections:
        passes = F.lit(True)
        for other, values in selections.items():
            if other != field and values:
                passes = passes & chosen[other]
        panels.append(
            F.struct(
                F.lit(field).alias("slicer"),
                F.col(field).cast("string").alias("option"),
                chosen[field].alias("is_selected"),
                F.when(passes, F.col("rows")).otherwise(0).alias("passing"),
            )
        )
    options = counted.select("rows", F.inline(F.array(*panels)))
    return options.groupBy("slicer", "option", "is_selected").agg(
        F.sum("rows").alias("row_count"), F.sum("passing").alias("associated_rows")
    ).select("slicer", "option", "is_selected", "row_count", "associated_rows")


def slicer_filter(dataset: DataFrame, selections: Mapping[str | Column, object]) -> DataFrame:
    """Apply single-select (a value) and multi-select (a list) choices.

    Matching is exact; a NULL field never matches a selection.
    """
    out = dataset
    for field, choice in selections.items():
        c = F.col(field) if isinstance(field, str) else field
        if isinstance(choice, (list, tuple, set, frozenset)):
            out = out.filter(c.isin(list(choice)))
        else:
            out = out.filter(c == F.lit(choice))
    return out


def formatted_metrics(
    model: MetricModel,
    dims: Sequence[str],
    measures: Sequence[str],
    text_suffix: str = "_text",
    overrides: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Measures with display names in column metadata and display-text columns.

    Fields may be asked by synonym. Each measure with a format gets a
    ``<name>_text`` column rendered by its format spec; ``overrides`` replaces
    the text of a measure with a Column of the caller's.
    """
    result = model.query(dims, measures)
    texts = []
    for ref in measures:
        name = model.canonical(ref)
        spec = model.measure(name).format
        if overrides and name in overrides:
            texts.append(overrides[name].alias(name + text_suffix))
        elif spec:
            texts.append(display_text(F.col(name), spec).alias(name + text_suffix))
    return result.select("*", *texts)
