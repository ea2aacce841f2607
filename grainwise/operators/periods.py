"""Period metrics: reporting anchor, month-to-date, run rate, budget variance,
gap-free trends, date roles and long-form metric tables.

The reporting anchor is one row of scalar aggregates. It is fetched once so
that the period bounds become literals: Spark then pushes them into the
Parquet scan and skips row groups outside the month, which a join against a
one-row table could not do.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grainwise.operators.model import MetricModel
from grainwise.session import checkpoint_dir


@dataclass(frozen=True)
class ReportingPeriod:
    anchor_date: dt.date
    month_start: dt.date
    month_end: dt.date
    days_elapsed: int
    days_in_month: int


def reporting_period(
    facts: DataFrame, date: str, anchor: dt.date | str | None = None
) -> DataFrame:
    """One row: the anchor (given, or the latest fact date), its month's
    bounds, days elapsed and days in the month."""
    if anchor is None:
        base = facts.agg(F.max(date).alias("anchor_date"))
    else:
        value = anchor if isinstance(anchor, dt.date) else dt.date.fromisoformat(anchor)
        base = facts.sparkSession.range(1).select(F.lit(value).alias("anchor_date"))
    a = F.col("anchor_date")
    return base.select(
        a,
        F.trunc(a, "MM").alias("month_start"),
        F.last_day(a).alias("month_end"),
        F.dayofmonth(a).alias("days_elapsed"),
        F.dayofmonth(F.last_day(a)).alias("days_in_month"),
    )


def resolve_period(period: DataFrame) -> ReportingPeriod | None:
    """Fetch the one-row period; None when there are no facts to anchor on."""
    row = period.first()
    if row is None or row.anchor_date is None:
        return None
    return ReportingPeriod(
        row.anchor_date, row.month_start, row.month_end, row.days_elapsed, row.days_in_month
    )


def _period_filter(date_dim: str, p: ReportingPeriod | None) -> str:
    if p is None:
        return "false"
    return (
        f"`{date_dim}` >= DATE'{p.month_start.isoformat()}' "
        f"AND `{date_dim}` <= DATE'{p.anchor_date.isoformat()}'"
    )


def mtd_metrics(
    model: MetricModel,
    period: DataFrame,
    date_dim: str,
    dims: Sequence,
    measures: Sequence,
) -> DataFrame:
    """Measures from the first of the anchor month through the anchor date."""
    p = resolve_period(period)
    return model.query(dims, measures, where=_period_filter(date_dim, p))


def projection_metrics(
    model: MetricModel,
    period: DataFrame,
    date_dim: str,
    dims: Sequence[str],
    measures: Mapping[str, tuple[str, str]],
) -> DataFrame:
    """Month-end run rate of additive measures: MTD x days in month / days elapsed.

    ``measures`` maps a measure to (MTD output name, projected output name).
    Distinct counts and ratios do not scale with time and are refused.
    """
    for name in measures:
        if model.measure(name).additive is not True:
            raise ValueError(f"measure {name!r} is not additive and cannot be projected")
    p = resolve_period(period)
    mtd = model.query(dims, list(measures), where=_period_filter(date_dim, p))
    scale = F.lit(p.days_in_month / p.days_elapsed if p else None).cast("double")
    out = [F.col(d) for d in dims]
    for name, (mtd_name, proj_name) in measures.items():
        out.append(F.col(name).alias(mtd_name))
    for name, (mtd_name, proj_name) in measures.items():
        out.append((F.col(name).cast("double") * scale).alias(proj_name))
    return mtd.select(*out)


def variance_metrics(
    actual: DataFrame,
    budget: DataFrame,
    keys: Sequence[str],
    actual_value: str,
    budget_value: str,
    actual_name: str = "actual",
    budget_name: str = "budget",
    money_type: str = "decimal(28,2)",
) -> DataFrame:
    """Actual, budget, difference and percentage per key.

    Both sides are aggregated to the key first, so the join matches one row
    to one row; a full outer join with NULL-safe keys keeps cells found on
    either side. Amounts are reported as ``money_type``.
    """
    a = actual.groupBy(*keys).agg(F.sum(actual_value).cast(money_type).alias(actual_name))
    b = budget.groupBy(*[F.col(k).alias(f"__b_{k}") for k in keys]).agg(
        F.sum(budget_value).cast(money_type).alias(budget_name)
    )
    cond = [F.col(k).eqNullSafe(F.col(f"__b_{k}")) for k in keys]
    joined = a.join(b, cond, "full")
    # Without a budget, or with one of zero, there is nothing to vary from.
    variance = F.col(actual_name) - F.nullif(F.col(budget_name), F.lit(0))
    return joined.select(
        *[F.coalesce(F.col(k), F.col(f"__b_{k}")).alias(k) for k in keys],
        F.col(actual_name),
        F.col(budget_name),
        variance.cast(money_type).alias("variance"),
        (variance.cast("double") / F.nullif(F.col(budget_name).cast("double"), F.lit(0.0))).alias(
            "variance_pct"
        ),
    )


def fill_gaps(
    totals: DataFrame,
    members: DataFrame,
    dim: str,
    period: str,
    first: dt.date,
    last: dt.date,
    step_months: int,
    zero_columns: Sequence[str],
    present: str,
) -> DataFrame:
    """Give every member every period from ``first`` to ``last``.

    ``totals`` holds one row per (member, period) that had rows, with a
    non-NULL ``present`` column; ``members`` one row per member. Each
    member's periods come from ``sequence`` and ``explode`` of its own row,
    so the grid is generated in parallel and no task holds more than one
    member's periods. Missing periods get 0 in ``zero_columns``; a period
    that had rows keeps its values, NULL sums included.
    """
    step = F.expr(f"INTERVAL {step_months} MONTH")
    grid = members.select(
        dim, F.explode(F.sequence(F.lit(first), F.lit(last), step)).alias(period)
    )
    g, t = grid.alias("g"), totals.alias("t")
    cond = F.col(f"g.{dim}").eqNullSafe(F.col(f"t.{dim}")) & (
        F.col(f"g.{period}") == F.col(f"t.{period}")
    )
    values = [
        c for c in totals.columns if c not in (dim, period, present)
    ]
    out = [F.col(f"g.{dim}").alias(dim), F.col(f"g.{period}").alias(period)]
    for c in values:
        if c in zero_columns:
            zero = F.lit(0).cast(totals.schema[c].dataType)
            out.append(F.when(F.col(f"t.{present}").isNull(), zero).otherwise(F.col(f"t.{c}")).alias(c))
        else:
            out.append(F.col(f"t.{c}").alias(c))
    return g.join(t, cond, "left").select(*out)


def _kept(totals: DataFrame) -> DataFrame:
    """Compute period totals once, so that bounds, members and shares don't read the facts again."""
    checkpoint_dir(totals.sparkSession)
    return totals.checkpoint()


def _bounds(totals: DataFrame, period: str) -> tuple[dt.date, dt.date] | None:
    """First and last period of all totals (one row fetched)."""
    row = totals.agg(F.min(period).alias("first"), F.max(period).alias("last")).first()
    if row is None or row["first"] is None:
        return None
    return row["first"], row["last"]


def trend_metrics(
    df: DataFrame,
    date: str,
    dim: str,
    value: str,
    value_name: str = "total_revenue",
) -> DataFrame:
    """Gap-free monthly series per member with prior month, change and 3-month mean.

    The month range is the earliest to the latest month over all rows, and
    every member gets every month; a month without rows has total 0. The
    windows are partitioned by member, so no group holds more than the
    number of months.
    """
    monthly = df.groupBy(F.col(dim), F.trunc(F.col(date), "MM").alias("month")).agg(
        F.sum(value).alias(value_name), F.count(F.lit(1)).alias("__rows")
    )
    monthly = _kept(monthly)
    value_type = monthly.schema[value_name].dataType
    bounds = _bounds(monthly, "month")
    if bounds is None:
        full = monthly.select(dim, "month", value_name).limit(0)
    else:
        members = monthly.select(dim).distinct()
        full = fill_gaps(monthly, members, dim, "month", *bounds, 1, [value_name], "__rows")
        full = full.select(dim, "month", value_name)
    w = Window.partitionBy(dim).orderBy("month")
    prior = F.lag(value_name, 1).over(w)
    return full.select(
        dim,
        "month",
        value_name,
        prior.alias("prior_month_revenue"),
        (F.col(value_name) - prior).cast(value_type).alias("change"),
        F.avg(F.col(value_name).cast("double")).over(w.rowsBetween(-2, 0)).alias("three_month_avg"),
    )


def share_trend(
    df: DataFrame,
    date: str,
    dim: str,
    values: Mapping[str, str],
    step_months: int = 3,
) -> DataFrame:
    """Gap-free totals per member and period with each member's share of the period.

    Periods are ``step_months`` long, aligned like ``trunc(date, 'quarter')``
    for 3 or ``'MM'`` for 1. ``values`` maps an output total to its source
    column; each total gets a ``<name>_share`` of the period's total over all
    members (NULL when that is 0 or NULL). Period totals come from a
    ``groupBy`` and are joined back, so no task ever holds a whole period.
    """
    unit = {1: "MM", 3: "quarter", 12: "year"}[step_months]
    totals = df.groupBy(F.col(dim), F.trunc(F.col(date), unit).alias("period_start")).agg(
        *[F.sum(src).alias(name) for name, src in values.items()],
        F.count(F.lit(1)).alias("__rows"),
    )
    totals = _kept(totals)
    bounds = _bounds(totals, "period_start")
    if bounds is None:
        full = totals.select(dim, "period_start", *values).limit(0)
        period_totals = full.select("period_start", *values)
    else:
        members = totals.select(dim).distinct()
        full = fill_gaps(totals, members, dim, "period_start", *bounds, step_months, list(values), "__rows")
        # One row per period, and the number of periods is known from the
        # bounds, so this side is safe to broadcast whatever the member count.
        period_totals = F.broadcast(
            totals.groupBy("period_start").agg(
                *[F.sum(F.col(name).cast("double")).alias(name) for name in values]
            )
        )
    p = period_totals.select(
        F.col("period_start").alias("__p"), *[F.col(n).alias(f"__all_{n}") for n in values]
    )
    shares = [
        (F.col(name).cast("double") / F.nullif(F.col(f"__all_{name}"), F.lit(0.0))).alias(
            f"{name}_share"
        )
        for name in values
    ]
    joined = full.join(p, full["period_start"] == p["__p"], "left")
    return joined.select(dim, "period_start", *values, *shares)


def date_role_metrics(
    df: DataFrame,
    roles: Mapping[str, str],
    aggs: Mapping[str, Column],
    grain: str = "MM",
    role_name: str = "date_role",
    period_name: str = "month",
) -> DataFrame:
    """The same aggregates by period of several date roles.

    ``roles`` maps a role label to its date column. Each role is aggregated for
    itself, so a task that counts distinct keys holds those of one role only. A
    NULL date leaves the row out of that role only.
    """
    parts = [
        df.where(F.col(column).isNotNull())
        .groupBy(F.lit(role).alias(role_name), F.trunc(F.col(column), grain).alias(period_name))
        .agg(*[c.alias(n) for n, c in aggs.items()])
        for role, column in roles.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def metric_table(
    result: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    catalog: DataFrame,
    catalog_columns: Sequence[str] = ("display_name", "format_kind"),
) -> DataFrame:
    """Results in long form, one row per key and metric, with catalog attributes."""
    long = result.select(
        *keys, *[F.col(m).cast("double").alias(m) for m in measures]
    ).unpivot(list(keys), list(measures), "metric_name", "value")
    cat = catalog.select("metric_name", *catalog_columns)
    return long.join(cat, "metric_name", "left").select(
        *keys, "metric_name", "value", *catalog_columns
    )
