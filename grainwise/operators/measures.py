"""Measures: named aggregates declared once and evaluated at any grain.

A base measure is one aggregate (sum, count, avg, min, max) over a row-level
input expression, optionally DISTINCT and optionally narrowed by its own
FILTER. A composed measure is an expression over other measures' names,
evaluated after aggregation at the same grain, so ratios are always the ratio
of totals and never an average of finer ratios.

Expressions are Spark SQL text over the model's source and joined columns
(``proc.is_surgical``); they are handed to ``F.expr`` and never parsed here.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

_AGGS = {"sum", "count", "avg", "min", "max"}


@dataclass(frozen=True)
class Measure:
    """A named aggregate.

    Exactly one of ``agg`` (base measure) or ``expr`` (composed measure) is set.
    ``parts`` holds inline aggregates private to a composed measure (a ratio
    of two aggregates); ``uses`` names other measures of the model it reads.
    ``additive`` says whether summing finer-grain results gives this measure:
    True, False, or "by key" when it adds up only while each key sits in one row.
    """

    name: str
    agg: str | None = None
    input: str = "1"
    where: str | None = None
    distinct: bool = False
    expr: str | None = None
    uses: tuple[str, ...] = ()
    parts: tuple[Measure, ...] = ()
    dtype: str | None = None
    display_name: str | None = None
    format: str | None = None
    synonyms: tuple[str, ...] = ()
    additive: bool | str | None = None
    description: str | None = None

    def __post_init__(self):
        if (self.agg is None) == (self.expr is None):
            raise ValueError(f"measure {self.name!r} needs exactly one of agg or expr")
        if self.agg is not None and self.agg not in _AGGS:
            raise ValueError(f"measure {self.name!r}: unknown aggregate {self.agg!r}")

    @property
    def is_composed(self) -> bool:
        return self.expr is not None

    def aggregate_sql(self, input_col: str | None, filter_col: str | None) -> str:
        """Aggregate SQL over private input and filter column names."""
        arg = "1" if input_col is None else f"`{input_col}`"
        distinct = "DISTINCT " if self.distinct else ""
        sql = f"{self.agg}({distinct}{arg})"
        if filter_col is not None:
            sql += f" FILTER (WHERE `{filter_col}`)"
        return sql


def ratio_sql(numerator: str, denominator: str) -> str:
    """Double ratio of two measure columns; NULL on a zero or NULL denominator."""
    return (
        f"CAST(`{numerator}` AS DOUBLE) / NULLIF(CAST(`{denominator}` AS DOUBLE), 0D)"
    )


# Constructors for the measure kinds.


def measure_sum(name: str, col: str, **meta) -> Measure:
    """Additive total; NULLs skipped, NULL over no values."""
    return Measure(name, agg="sum", input=col, additive=True, **meta)


def measure_count(name: str, **meta) -> Measure:
    """Row count; 0 over no rows."""
    return Measure(name, agg="count", input="1", additive=True, **meta)


def measure_avg(name: str, col: str, dtype: str | None = "double", **meta) -> Measure:
    """Mean of non-NULL values.

    With ``dtype='double'`` the values are averaged as DOUBLE, so a decimal
    mean is not first rounded to the decimal result's scale.
    """
    value = f"CAST(({col}) AS DOUBLE)" if dtype == "double" else col
    return Measure(name, agg="avg", input=value, dtype=dtype, additive=False, **meta)


def measure_distinct(name: str, col: str, additive: bool | str = False, **meta) -> Measure:
    """Exact count of distinct non-NULL values."""
    return Measure(name, agg="count", input=col, distinct=True, additive=additive, **meta)


def measure_filtered_sum(name: str, col: str, where: str, **meta) -> Measure:
    """Sum over the rows where the predicate is true; NULL when none match."""
    return Measure(name, agg="sum", input=col, where=where, additive=True, **meta)


def measure_filtered_count(name: str, where: str, **meta) -> Measure:
    """Rows where the predicate is true; a NULL predicate does not match."""
    return Measure(name, agg="count", input="1", where=where, additive=True, **meta)


def measure_filtered_distinct(
    name: str, col: str, where: str, additive: bool | str = False, **meta
) -> Measure:
    """Distinct non-NULL values over the rows where the predicate is true."""
    return Measure(
        name, agg="count", input=col, where=where, distinct=True, additive=additive, **meta
    )


def measure_ratio(name: str, numerator: Measure, denominator: Measure, **meta) -> Measure:
    """Ratio of two inline aggregates at the same grain; NULL on zero."""
    num = replace(numerator, name=f"__{name}__num")
    den = replace(denominator, name=f"__{name}__den")
    return Measure(
        name,
        expr=ratio_sql(num.name, den.name),
        parts=(num, den),
        additive=False,
        **meta,
    )


def measure_composed(name: str, expr: str, uses: tuple[str, ...] | list[str], **meta) -> Measure:
    """Expression over other measures of the model, evaluated at the same grain."""
    return Measure(name, expr=expr, uses=tuple(uses), additive=False, **meta)


def ratio_of(name: str, numerator: str, denominator: str, **meta) -> Measure:
    """Composed ratio of two named measures; NULL on a zero or NULL denominator."""
    return measure_composed(name, ratio_sql(numerator, denominator), (numerator, denominator), **meta)
