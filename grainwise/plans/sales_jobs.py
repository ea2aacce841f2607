"""Sales jobs: the priced fact, the flattened star, sales models and report queries.

Each job takes ``(spark, base_dir)`` and returns a DataFrame over the retail
tables in ``base_dir``. Non-additive measures (margins, average order value)
are always evaluated at the displayed grain from the star's rows.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grainwise.functions.assign import divisibility_rules
from grainwise.functions.text import parse_text_date
from grainwise.operators.grouping import metric_subtotals, pivot_matrix
from grainwise.operators.measures import ratio_sql
from grainwise.operators.periods import trend_metrics, variance_metrics
from grainwise.operators.reports import category_breakdown, kpi_cards, measure_scatter
from grainwise.operators.reports import monthly_series, slicer_filter, slicer_options, slicer_panel
from grainwise.plans.retail import load_retail, price_orders, priced_orders_with_products
from grainwise.plans.retail import sales_model, sales_model_full, sales_star
from grainwise.sources.stored import publish_stored, read_stored
from grainwise.sources.tables import publish_view, table_scan


def _full_model(spark: SparkSession, base_dir: str):
    return sales_model_full(sales_star(load_retail(spark, base_dir)))


def sales_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue, margin, completed revenue and order count per product category."""
    m = _full_model(spark, base_dir)
    return m.query(
        ["product_category"],
        ["total_revenue", "profit_margin", "revenue_completed", "order_count"],
    )


def sales_fact_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Price orders, drop those after the cut-off and store them as the current ``sales_fact``."""
    t = load_retail(spark, base_dir)
    fact = price_orders(t.orders, t.products)
    return publish_stored(spark, base_dir, "sales_fact", {"sales_fact": fact})["sales_fact"]


def sales_enriched_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """The flattened sales star, published as a named view."""
    return publish_view(sales_star(load_retail(spark, base_dir)), "sales_enriched")


def sales_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seven measures at the grain of the bare fact's five dimensions."""
    t = load_retail(spark, base_dir)
    m = sales_model(price_orders(t.orders, t.products))
    return m.query(
        ["order_date", "customer_id", "product_id", "rep_id", "order_status"],
        [
            "total_revenue",
            "total_profit",
            "total_cost",
            "order_count",
            "avg_order_value",
            "profit_margin",
            "revenue_completed",
        ],
    )


def sales_metrics_full(spark: SparkSession, base_dir: str) -> DataFrame:
    """All eight star measures by calendar year and sales territory."""
    m = _full_model(spark, base_dir)
    return m.query(
        ["year", "territory"],
        [
            "total_revenue",
            "total_profit",
            "total_cost",
            "order_count",
            "avg_order_value",
            "profit_margin",
            "revenue_completed",
            "total_quantity",
        ],
    )


# Grain of the wide sales dashboard dataset.
DATASET_DIMENSIONS = [
    "order_date",
    "order_status",
    "product_name",
    "product_category",
    "rep_name",
    "territory",
    "customer_name",
    "customer_segment",
    "region",
    "year",
    "quarter",
]
DATASET_MEASURES = [
    "total_revenue",
    "total_profit",
    "order_count",
    "profit_margin",
    "avg_order_value",
    "revenue_completed",
    "total_quantity",
]


def sales_dataset_frame(star: DataFrame) -> DataFrame:
    m = sales_model_full(star)
    return m.query(
        DATASET_DIMENSIONS,
        DATASET_MEASURES,
        derived={"quarter_label": "concat(year, ' Q', quarter)"},
    )


def sales_dataset(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seven measures at eleven dimensions plus a year-quarter label."""
    return sales_dataset_frame(sales_star(load_retail(spark, base_dir)))


def executive_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue, profit, order count and margin over the whole star, as one row."""
    m = _full_model(spark, base_dir)
    return kpi_cards(m, ["total_revenue", "total_profit", "order_count", "profit_margin"])


def revenue_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly revenue of the star for the line chart."""
    star = sales_star(load_retail(spark, base_dir))
    return monthly_series(star, "order_date", "revenue", "month", "total_revenue")


def revenue_by_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue per customer segment for the donut chart."""
    star = sales_star(load_retail(spark, base_dir))
    return category_breakdown(star, "customer_segment", "revenue", "total_revenue")


def revenue_by_rep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue per rep name for the bar chart; reps sharing a name share a bar."""
    star = sales_star(load_retail(spark, base_dir))
    return category_breakdown(star, "rep_name", "revenue", "total_revenue")


def year_slicer_options(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each order year with the number of sales dataset rows in it."""
    star = sales_star(load_retail(spark, base_dir))
    dataset_rows = star.select(*DATASET_DIMENSIONS).distinct()
    return slicer_options(dataset_rows, "year", "year")


# Quarters shown as matrix columns: (year, quarter) pairs.
MATRIX_QUARTERS = [(y, q) for y in (2023, 2024, 2025) for q in (1, 2, 3, 4)]


def rep_quarter_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rep by quarter: revenue and margin per cell, the margin taken at the cell's grain."""
    star = sales_star(load_retail(spark, base_dir))
    keys = [f"{y}_q{q}" for y, q in MATRIX_QUARTERS]
    pivot_key = F.concat(F.col("year"), F.lit("_q"), F.col("quarter"))
    cells = pivot_matrix(
        star, ["rep_name"], pivot_key, keys, {"revenue": "revenue", "profit": "profit"}
    )
    out = [F.col("rep_name")]
    for k in keys:
        out.append(F.col(f"{k}_revenue").alias(f"revenue_{k}"))
        out.append(F.expr(ratio_sql(f"{k}_profit", f"{k}_revenue")).alias(f"margin_{k}"))
    return cells.select(*out)


def rep_quarter_subtotals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cells, rep totals, quarter totals and grand total of revenue and margin.

    One cube pass evaluates both measures from the rows at every level, so a
    total's margin is its own profit over its own revenue.
    """
    m = _full_model(spark, base_dir)
    return metric_subtotals(
        m,
        ["rep_name"],
        [("quarter_label", "concat(year, ' Q', quarter)")],
        ["total_revenue", "profit_margin"],
    )


def region_scatter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per region: order count, average order value and revenue at the region's grain."""
    m = _full_model(spark, base_dir)
    return measure_scatter(m, "region", "order_count", "avg_order_value", "total_revenue")


def customer_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per sales dataset row with its customer name, revenue, orders and margin."""
    m = _full_model(spark, base_dir)
    return m.query(
        DATASET_DIMENSIONS, ["total_revenue", "order_count", "profit_margin"]
    ).select("customer_name", "total_revenue", "order_count", "profit_margin")


def sales_slicer_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue by category after a single-select year and a multi-select segment."""
    # The year as a date range reaches the Parquet scan; a computed year does not.
    in_year = F.col("order_date").between(F.lit(dt.date(2024, 1, 1)), F.lit(dt.date(2024, 12, 31)))
    star = sales_star(load_retail(spark, base_dir)).where(in_year)
    kept = slicer_filter(star, {"year": 2024, "customer_segment": ["Enterprise", "SMB"]})
    return kept.groupBy("product_category").agg(
        F.sum("revenue").alias("total_revenue"), F.count(F.lit(1)).alias("order_count")
    )


def sales_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gap-free monthly revenue per product category with prior month, change, 3-month mean."""
    t = load_retail(spark, base_dir)
    priced = priced_orders_with_products(t.orders, t.products)
    return trend_metrics(priced, "order_date", "product_category", "revenue")


def variance_to_budget(spark: SparkSession, base_dir: str) -> DataFrame:
    """Actual revenue against budget per month, category and territory, cells from both."""
    t = load_retail(spark, base_dir)
    priced = priced_orders_with_products(t.orders, t.products)
    actual = priced.join(t.reps.select("rep_id", "territory"), "rep_id", "inner").select(
        F.trunc("order_date", "MM").alias("month"), "product_category", "territory", "revenue"
    )
    budget = t.budgets.select(
        F.col("budget_month").alias("month"), "product_category", "territory", "budget_amount"
    )
    return variance_metrics(
        actual,
        budget,
        ["month", "product_category", "territory"],
        "revenue",
        "budget_amount",
        actual_name="actual_revenue",
        budget_name="budget_amount",
    )


def rep_quota_attainment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completed revenue against annual quota per rep and order year.

    Only orders exactly 'Completed' count toward quota; attainment is
    completed revenue over the rep's annual quota, NULL when the quota is 0.
    """
    t = load_retail(spark, base_dir)
    # Exact copies of an order row are one order.
    priced = priced_orders_with_products(t.orders.distinct(), t.products)
    reps = t.reps.select("rep_id", "rep_name", "annual_quota")
    per_year = priced.join(reps, "rep_id", "inner").groupBy(
        "rep_id", "rep_name", F.year("order_date").alias("year"), "annual_quota"
    ).agg(
        F.sum(F.when(F.col("order_status") == "Completed", F.col("revenue"))).alias(
            "revenue_completed"
        ),
        F.count(F.lit(1)).alias("order_count"),
    )
    return per_year.select(
        "rep_id",
        "rep_name",
        "year",
        "annual_quota",
        "revenue_completed",
        "order_count",
        F.expr(ratio_sql("revenue_completed", "annual_quota")).alias("attainment"),
    )


def account_signup_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Star revenue and buyers by customer signup month and order year.

    Signup dates arrive as text in several layouts; unreadable ones form a
    NULL cohort rather than being dropped.
    """
    t = load_retail(spark, base_dir)
    cohorts = t.accounts.select(
        "customer_id", F.trunc(parse_text_date("signup_date"), "MM").alias("cohort_month")
    )
    # The star's rows: priced orders with a known rep and a known account.
    priced = priced_orders_with_products(t.orders, t.products)
    joined = priced.join(t.reps.select("rep_id"), "rep_id", "inner").join(
        cohorts, "customer_id", "inner"
    )
    return joined.groupBy("cohort_month", F.year("order_date").alias("year")).agg(
        F.sum("revenue").alias("total_revenue"),
        F.count_distinct("customer_id").alias("buyers"),
        F.count(F.lit(1)).alias("order_count"),
    )


# Order stand-in rules: (divisor, value), first divisor of the key wins.
QUANTITY_RULES = [(7, 5), (5, 3), (3, 2)]
DISCOUNT_RULES = [(10, "0.20"), (7, "0.15"), (4, "0.10"), (3, "0.05")]
STATUS_RULES = [(25, "Cancelled"), (15, "Pending"), (40, "Refunded")]


def rule_assign_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stand-in quantity, discount and status per distinct order key."""
    keys = table_scan(spark, base_dir, "retail_orders", ["order_id"]).distinct()
    discount = divisibility_rules(
        "order_id", [(d, F.lit(v).cast("decimal(3,2)")) for d, v in DISCOUNT_RULES],
        F.lit("0.00").cast("decimal(3,2)"),
    )
    return keys.select(
        "order_id",
        divisibility_rules("order_id", QUANTITY_RULES, 1).cast("int").alias("assigned_quantity"),
        discount.alias("assigned_discount"),
        divisibility_rules("order_id", STATUS_RULES, "Completed").alias("assigned_status"),
    )


# Owner rules: region -> (rep for even keys, rep for odd keys); others get the default.
OWNER_POOLS = {"West": (201, 204), "East": (202, 205)}
OWNER_DEFAULT = 203


def assign_owner(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stand-in rep per distinct order from the customer's region and key parity."""
    orders = table_scan(spark, base_dir, "retail_orders", ["order_id", "customer_id"]).distinct()
    accounts = table_scan(spark, base_dir, "accounts", ["customer_id", "region"])
    joined = orders.join(accounts, "customer_id", "inner")
    even = F.pmod(F.col("order_id"), F.lit(2)) == 0
    rep = None
    for region, (even_rep, odd_rep) in OWNER_POOLS.items():
        choice = F.when(even, even_rep).otherwise(odd_rep)
        cond = F.col("region") == region
        rep = F.when(cond, choice) if rep is None else rep.when(cond, choice)
    return joined.select(
        "order_id", "region", rep.otherwise(OWNER_DEFAULT).cast("int").alias("assigned_rep_id")
    )


def dashboard_slicer_options(spark: SparkSession, base_dir: str) -> DataFrame:
    """Year, segment and region options with the sales rows left under the other selections."""
    selections = {"year": [2024], "customer_segment": ["Enterprise", "SMB"], "region": []}
    return slicer_panel(sales_dataset(spark, base_dir), selections)


def scorecard(
    orders: DataFrame, products: DataFrame, reps: DataFrame, budgets: DataFrame, anchor: dt.date
) -> DataFrame:
    """Month to date, run rate, budget and prior month per product category and territory.

    Orders and budgets are stacked and summed once, so a cell found on one side only stays.
    """
    month = anchor.replace(day=1)
    prior = (month - dt.timedelta(days=1)).replace(day=1)
    recent = orders.where(F.col("order_date") >= F.lit(prior))
    priced = priced_orders_with_products(recent, products, anchor)
    sold = priced.join(reps.select("rep_id", "territory"), "rep_id").select(
        "product_category",
        "territory",
        F.when(F.col("order_date") >= F.lit(month), F.col("revenue")).alias("mtd"),
        F.when(F.col("order_date") < F.lit(month), F.col("revenue")).alias("prior"),
    )
    planned = budgets.where(F.col("budget_month") == F.lit(month)).select(
        "product_category", "territory", F.col("budget_amount").alias("budget")
    )
    totals = (
        sold.unionByName(planned, allowMissingColumns=True)
        .groupBy("product_category", "territory")
        .agg(*[F.sum(c).cast("decimal(28,2)").alias(c) for c in ("mtd", "prior", "budget")])
    )
    days = calendar.monthrange(anchor.year, anchor.month)[1]
    projected = F.col("mtd").cast("double") * days / anchor.day
    budget = F.col("budget").cast("double")
    return totals.select(
        F.lit(anchor).alias("anchor_date"),
        "product_category",
        "territory",
        F.col("mtd").alias("mtd_revenue"),
        projected.alias("projected_revenue"),
        F.col("budget").alias("budget_amount"),
        (projected - budget).alias("projected_variance"),
        ((projected - budget) / F.nullif(budget, F.lit(0.0))).alias("projected_variance_pct"),
        F.col("prior").alias("prior_month_revenue"),
    )


def month_end_scorecard(
    spark: SparkSession, base_dir: str, anchor: dt.date = dt.date(2025, 11, 18)
) -> DataFrame:
    """Store the scorecard of ``anchor`` beside those of other days, and return its rows.

    A rerun replaces the rows of its anchor, also by none, and keeps all others.
    """
    t = load_retail(spark, base_dir)
    rows = scorecard(t.orders, t.products, t.reps, t.budgets, anchor)
    before = read_stored(spark, base_dir, "scorecard")
    if before is not None:
        rows = rows.unionByName(before.where(F.col("anchor_date") != F.lit(anchor)))
    # One small row per anchor, category and territory.
    stored = publish_stored(spark, base_dir, "scorecard", {"scorecard": rows.coalesce(1)})
    return stored["scorecard"].where(F.col("anchor_date") == F.lit(anchor))
