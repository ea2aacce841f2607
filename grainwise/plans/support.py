"""Support tickets: the raw-ticket model, cleanup and the support page queries.

The ticket export is messy on purpose: priority has many spellings, text
timestamps come in several layouts or as junk, and status case varies. The
support model groups values exactly as spelled; ``clean_tickets`` is the
separate step that folds and parses them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grainwise.functions.text import fold_priority, parse_iso_timestamp, parse_ticket_timestamp
from grainwise.operators.measures import measure_avg, measure_count, measure_filtered_count
from grainwise.operators.model import Dimension, MetricModel
from grainwise.operators.ordering import with_position
from grainwise.operators.reports import kpi_cards, monthly_series
from grainwise.operators.similar_sets import similar_sets
from grainwise.sources.tables import inline_lookup, publish_view, table_scan

SUPPORT_MEASURE_NAMES = ["ticket_count", "avg_resolution_hours", "avg_csat", "open_tickets"]


def support_model(tickets: DataFrame) -> MetricModel:
    """Support model over raw tickets: 4 dimensions, 4 measures."""
    return MetricModel(
        source=tickets,
        dimensions=[
            Dimension("created_at", "created_at", "Created At"),
            Dimension("customer_id", "customer_id", "Customer"),
            Dimension("priority", "priority", "Priority"),
            Dimension("status", "status", "Status"),
        ],
        measures=[
            measure_count("ticket_count", display_name="Ticket Count", format="n0"),
            measure_avg(
                "avg_resolution_hours",
                "resolution_hours",
                display_name="Avg Resolution Hours",
                format="n1",
            ),
            measure_avg("avg_csat", "csat_score", display_name="Avg CSAT", format="n1"),
            measure_filtered_count(
                "open_tickets",
                "status <> 'Resolved'",
                display_name="Open Tickets",
                format="n0",
            ),
        ],
        name="support_metrics",
        comment="Support ticket KPIs over the raw ticket export",
    )


def _tickets(spark: SparkSession, base_dir: str) -> DataFrame:
    return table_scan(spark, base_dir, "support_tickets")


def ticket_detail(tickets: DataFrame, accounts: DataFrame) -> DataFrame:
    """Ticket rows with the customer's name; tickets without an account drop out."""
    names = accounts.select("customer_id", "customer_name")
    return tickets.join(names, "customer_id", "inner").select(
        "ticket_id",
        "created_at",
        "priority",
        "status",
        "issue_description",
        "resolution_hours",
        "csat_score",
        "customer_name",
    )


def support_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """The four ticket measures by priority and status exactly as spelled."""
    m = support_model(_tickets(spark, base_dir))
    return m.query(["priority", "status"], SUPPORT_MEASURE_NAMES)


def support_dataset(spark: SparkSession, base_dir: str) -> DataFrame:
    """The four ticket measures at the grain of creation text, priority and status."""
    m = support_model(_tickets(spark, base_dir))
    return m.query(["created_at", "priority", "status"], SUPPORT_MEASURE_NAMES)


def support_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Open tickets, mean satisfaction and mean resolution hours over all tickets."""
    m = support_model(_tickets(spark, base_dir))
    return kpi_cards(m, ["open_tickets", "avg_csat", "avg_resolution_hours"])


def support_detail_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ticket rows with customer names, published as a named view."""
    detail = ticket_detail(_tickets(spark, base_dir), table_scan(spark, base_dir, "accounts"))
    return publish_view(detail, "support_detail")


def support_ticket_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ticket list, newest first by creation text, with a 1-based position."""
    detail = ticket_detail(_tickets(spark, base_dir), table_scan(spark, base_dir, "accounts"))
    ordered = with_position(
        detail,
        [F.col("created_at").desc_nulls_last(), F.col("ticket_id").asc_nulls_last()],
    )
    return ordered.select(
        "position",
        "ticket_id",
        "customer_name",
        "priority",
        "status",
        "issue_description",
        "resolution_hours",
        "csat_score",
        "created_at",
    )


def tickets_by_priority(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ticket count per priority exactly as spelled."""
    m = support_model(_tickets(spark, base_dir))
    return m.query(["priority"], ["ticket_count"])


def tickets_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ticket count per month of the ISO creation text; other layouts count as NULL."""
    tickets = _tickets(spark, base_dir)
    return monthly_series(
        tickets, parse_iso_timestamp("created_at"), "ticket_id", "month", "ticket_count", "count"
    )


def clean_tickets_frame(tickets: DataFrame) -> DataFrame:
    return tickets.select(
        "ticket_id",
        "customer_id",
        parse_ticket_timestamp("created_at").alias("created_ts"),
        parse_ticket_timestamp("resolved_at").alias("resolved_ts"),
        fold_priority("priority").alias("priority"),
        "status",
        "issue_description",
        "resolution_hours",
        "csat_score",
    )


def clean_tickets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tickets with priority case folded and text timestamps parsed (junk gives NULL)."""
    return clean_tickets_frame(_tickets(spark, base_dir))


def ticket_resolution_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hours from creation to resolution per cleaned priority: mean, median, 90th percentile.

    Only tickets whose two timestamps both parse, with resolution not before
    creation, are measured. Percentiles use Spark's bounded-memory sketch
    (relative rank error 1/10000), so no priority's values are gathered in
    one task. The recorded ``resolution_hours`` mean is shown beside them.
    """
    tickets = clean_tickets_frame(_tickets(spark, base_dir))
    hours = F.expr("timestampdiff(SECOND, created_ts, resolved_ts)") / F.lit(3600.0)
    measured = tickets.withColumn("hours", hours).filter(F.col("hours") >= 0)
    return measured.groupBy("priority").agg(
        F.count(F.lit(1)).alias("resolved_tickets"),
        F.avg("hours").alias("mean_hours"),
        F.percentile_approx("hours", 0.5, 10000).alias("median_hours"),
        F.percentile_approx("hours", 0.9, 10000).alias("p90_hours"),
        F.avg(F.col("resolution_hours").cast("double")).alias("recorded_mean_hours"),
    )


def tickets_by_clean_priority(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ticket counts per folded priority, with the number of raw spellings merged."""
    tickets = _tickets(spark, base_dir).select("priority")
    return tickets.groupBy(fold_priority("priority").alias("clean")).agg(
        F.count(F.lit(1)).alias("ticket_count"),
        F.count_distinct("priority").alias("spellings"),
    ).withColumnRenamed("clean", "priority")


#: What separates the problem area from the rest of a description.
AREA_SEPARATORS = r" - | -- | — | \| |: "
#: Hours within which a ticket of each priority should be resolved.
TARGET_HOURS = [("critical", 8), ("high", 24), ("medium", 48), ("med", 48), ("low", 96)]


def ticket_sla_by_area(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tickets per problem area and the share resolved within their priority's target hours."""
    area = F.lower(F.trim(F.split("issue_description", AREA_SEPARATORS, 2)[0]))
    tickets = (
        _tickets(spark, base_dir)
        .dropDuplicates(["ticket_id"])
        .select(
            area.alias("issue_area"), F.lower(F.trim("priority")).alias("urgency"), "resolution_hours"
        )
    )
    timed = inline_lookup(tickets, TARGET_HOURS, "urgency string, target_hours int", "urgency")
    in_time = F.col("resolution_hours") <= F.col("target_hours")
    counted = timed.groupBy("issue_area").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count(in_time).alias("judged_tickets"),
        F.count_if(in_time).alias("within_target"),
    )
    rate = F.col("within_target") / F.nullif(F.col("judged_tickets"), F.lit(0))
    return counted.withColumn("sla_rate", rate)


def ticket_backlog_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tickets created, resolved and still open at the end of every day.

    Tickets without a creation date, or closed at an unknown time, are left out.
    The running total is over one row per day, not over tickets.
    """
    created, resolved = F.col("created_ts").cast("date"), F.col("resolved_ts").cast("date")
    closed = F.coalesce(F.lower(F.trim("status")).isin("resolved", "closed"), F.lit(False))
    tickets = (
        clean_tickets_frame(_tickets(spark, base_dir))
        .dropDuplicates(["ticket_id"])
        .where(created.isNotNull() & (resolved.isNotNull() | ~closed))
    )
    # ``greatest`` skips NULLs, so a ticket still open keeps no end.
    end = F.when(resolved.isNotNull(), F.greatest(created, resolved))
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    opened = F.struct(created.alias("day"), one.alias("created"), none.alias("resolved"))
    ended = F.struct(end.alias("day"), none.alias("created"), one.alias("resolved"))
    daily = (
        tickets.select(F.inline(F.array(opened, ended)))
        .where("day IS NOT NULL")
        .groupBy("day")
        .agg(F.sum("created").alias("created"), F.sum("resolved").alias("resolved"))
    )
    days = daily.agg(F.min("day").alias("first"), F.max("day").alias("last")).select(
        F.explode(F.sequence("first", "last")).alias("day")
    )
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        days.join(daily, "day", "left")
        .na.fill(0, ["created", "resolved"])
        .select(
            "day",
            F.col("created").alias("created_tickets"),
            F.col("resolved").alias("resolved_tickets"),
            F.sum(F.col("created") - F.col("resolved")).over(so_far).alias("open_tickets"),
        )
    )


def similar_tickets(spark: SparkSession, base_dir: str, percent: int = 80) -> DataFrame:
    """How many other tickets use nearly the same words as each ticket, and the first of them.

    Tickets with the same words are compared as one, so a report sent thousands
    of times costs no more than one sent once.
    """
    runs = F.regexp_extract_all("issue_description", F.lit(r"([\p{L}\p{Nd}]+)"))
    words = F.array_sort(F.array_distinct(F.transform(runs, F.lower)))
    tickets = (
        table_scan(spark, base_dir, "support_tickets", ["ticket_id", "issue_description"])
        .groupBy("ticket_id")
        .agg(F.min("issue_description").alias("issue_description"))
        .select("ticket_id", F.coalesce(words, F.array().cast("array<string>")).alias("words"))
    )
    sets = (
        tickets.where(F.size("words") > 0)
        .groupBy("words")
        .agg(F.min("ticket_id").alias("first_id"), F.count(F.lit(1)).alias("tickets"))
    )
    others = similar_sets(sets, "first_id", "words", percent, weight="tickets").select(
        F.col("key").alias("first_id"), "more", F.col("other").alias("other_id")
    )
    found = sets.join(others, "first_id", "left").select(
        "words",
        (F.col("tickets") - 1 + F.coalesce("more", F.lit(0))).alias("similar_tickets"),
        F.least("first_id", "other_id").alias("first_ticket_id"),
    )
    return tickets.join(found, "words", "left").select(
        "ticket_id",
        F.coalesce("similar_tickets", F.lit(0)).cast("bigint").alias("similar_tickets"),
        F.coalesce("first_ticket_id", "ticket_id").alias("first_ticket_id"),
    )
