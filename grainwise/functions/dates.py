"""Calendar tables and date-derived columns.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_start(date: str | Column) -> Column:
    """First day of the date's month, as a DATE."""
    return F.trunc(_col(date), "MM")


def quarter_start(date: str | Column) -> Column:
    """First day of the date's calendar quarter, as a DATE."""
    return F.trunc(_col(date), "quarter")


def month_name(date: str | Column) -> Column:
    """Full English month name."""
    return F.date_format(_col(date), "MMMM")


def quarter_label(date: str | Column) -> Column:
    """'Q<quarter> <year>', as in 'Q1 2024'."""
    d = _col(date)
    return F.concat(F.lit("Q"), F.quarter(d), F.lit(" "), F.year(d))


def year_quarter_label(date: str | Column) -> Column:
    """'<year> Q<quarter>', as in '2024 Q1'; sorts by time."""
    d = _col(date)
    return F.concat(F.year(d), F.lit(" Q"), F.quarter(d))


def fiscal_year_sql(date_sql: str, start_month: int = 10) -> str:
    """SQL for 'FY<year>'; months from ``start_month`` on belong to the next FY."""
    return (
        f"concat('FY', year({date_sql}) + "
        f"CASE WHEN month({date_sql}) >= {start_month} THEN 1 ELSE 0 END)"
    )


def fiscal_quarter_sql(date_sql: str, start_month: int = 10) -> str:
    """SQL for 'FQ<n>'; the fiscal year's first quarter opens in ``start_month``."""
    return (
        f"concat('FQ', CAST(floor(pmod(month({date_sql}) - {start_month}, 12) / 3) + 1 AS INT))"
    )


def fiscal_year(date: str | Column, start_month: int = 10) -> Column:
    """'FY<year>'; months from ``start_month`` on belong to the next year's FY."""
    d = _col(date)
    year = F.year(d) + F.when(F.month(d) >= start_month, 1).otherwise(0)
    return F.concat(F.lit("FY"), year)


def fiscal_quarter(date: str | Column, start_month: int = 10) -> Column:
    """'FQ<n>'; the fiscal year's first quarter opens in ``start_month``."""
    offset = F.pmod(F.month(_col(date)) - F.lit(start_month), F.lit(12))
    return F.concat(F.lit("FQ"), (F.floor(offset / 3) + 1).cast("int"))


def fiscal_calendar(df: DataFrame, date: str, start_month: int = 10) -> DataFrame:
    """Add ``fiscal_year`` and ``fiscal_quarter`` for the date column."""
    return df.withColumns(
        {
            "fiscal_year": fiscal_year(date, start_month),
            "fiscal_quarter": fiscal_quarter(date, start_month),
        }
    )


def age_years(event_date: str | Column, birth_date: str | Column) -> Column:
    """Whole years: floor(days from birth to event / 365.25)."""
    days = F.datediff(_col(event_date), _col(birth_date))
    return F.floor(days / F.lit(365.25)).cast("int")


# Age bands of the claims model, lowest first: (upper bound, label).
AGE_BANDS = [
    (18, "Pediatric (<18)"),
    (40, "Young Adult (18-39)"),
    (65, "Adult (40-64)"),
]
AGE_BAND_ELSE = "Senior (65+)"


def age_band(age: str | Column) -> Column:
    """Band an age; a NULL age falls into the last band, as the model defines."""
    a = _col(age)
    out = None
    for bound, label in AGE_BANDS:
        out = F.when(a < bound, label) if out is None else out.when(a < bound, label)
    return out.otherwise(AGE_BAND_ELSE)


def age_sql(event_sql: str, birth_sql: str) -> str:
    return f"CAST(floor(datediff({event_sql}, {birth_sql}) / 365.25) AS INT)"


def age_band_sql(age: str) -> str:
    """SQL CASE for the age bands; a NULL age falls into the last band."""
    whens = " ".join(f"WHEN {age} < {bound} THEN '{label}'" for bound, label in AGE_BANDS)
    return f"CASE {whens} ELSE '{AGE_BAND_ELSE}' END"


def _as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def calendar_dim(spark: SparkSession, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included, 15 columns.

    Rows come from ``spark.range`` so a long range is generated in parallel
    rather than exploded from one array in a single task.
    """
    first, last = _as_date(start), _as_date(end)
    days = (last - first).days + 1
    if days <= 0:
        raise ValueError("calendar end precedes its start")
    d = F.col("date_key")
    return (
        spark.range(days)
        .select(F.date_add(F.lit(first), F.col("id").cast("int")).alias("date_key"))
        .select(
            d,
            F.year(d).alias("year"),
            F.quarter(d).alias("quarter"),
            F.month(d).alias("month_num"),
            F.date_format(d, "MMMM").alias("month_name"),
            F.date_format(d, "MMM").alias("month_short"),
            F.dayofmonth(d).alias("day_of_month"),
            F.dayofweek(d).alias("day_of_week"),
            F.date_format(d, "EEEE").alias("day_name"),
            F.weekofyear(d).alias("week_of_year"),
            quarter_label(d).alias("quarter_label"),
            F.concat(F.date_format(d, "MMM"), F.lit(" "), F.year(d)).alias("month_year"),
            F.dayofweek(d).isin(1, 7).alias("is_weekend"),
            F.trunc(d, "MM").alias("first_of_month"),
            F.last_day(d).alias("last_of_month"),
        )
    )


def fiscal_calendar_dim(
    spark: SparkSession, start: str | dt.date, end: str | dt.date, start_month: int = 10
) -> DataFrame:
    """Calendar with the first ten day columns, then fiscal year, quarter and weekend flag."""
    base = calendar_dim(spark, start, end)
    return base.select(
        "date_key",
        "year",
        "quarter",
        "month_num",
        "month_name",
        "month_short",
        "day_of_month",
        "day_of_week",
        "day_name",
        "week_of_year",
        fiscal_year("date_key", start_month).alias("fiscal_year"),
        fiscal_quarter("date_key", start_month).alias("fiscal_quarter"),
        "is_weekend",
    )


def as_of_filter(df: DataFrame, date: str, as_of: str | dt.date) -> DataFrame:
    """Drop rows dated after the cut-off; the literal bound reaches the Parquet scan."""
    return df.filter(F.col(date) <= F.lit(_as_date(as_of)))
