"""Retail star: priced sales fact, flattened star and the sales models.

Orders carry no amounts; revenue and cost come from the product's list price
and unit cost. Orders dated after the reporting cut-off are dropped before
anything else, so the bound reaches the Parquet scan.

The sales star inner-joins priced orders to reps and accounts: an order
lacking either drops out, as a flattened view must. Lookups are left to
Spark's size-checked broadcast; large account tables fall back to a
sort-merge join without any change here.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grainwise.functions.dates import as_of_filter
from grainwise.operators.measures import Measure, measure_count, measure_filtered_sum
from grainwise.operators.measures import measure_ratio, measure_sum
from grainwise.operators.model import Dimension, MetricModel
from grainwise.sources.tables import table_scan

# Reporting cut-off of the sales fact: orders booked ahead of it are excluded.
SALES_AS_OF = dt.date(2025, 12, 31)

SALES_FACT_COLUMNS = [
    "order_id",
    "customer_id",
    "product_id",
    "rep_id",
    "order_date",
    "quantity",
    "unit_price",
    "discount_pct",
    "revenue",
    "cost",
    "profit",
    "order_status",
]

STAR_COLUMNS = [
    "order_id",
    "order_date",
    "order_status",
    "quantity",
    "revenue",
    "cost",
    "profit",
    "product_name",
    "product_category",
    "product_type",
    "list_price",
    "rep_name",
    "territory",
    "rep_title",
    "customer_name",
    "customer_segment",
    "region",
    "city",
    "state",
    "month_name",
    "quarter",
    "year",
    "day_of_week",
]


@dataclass
class RetailTables:
    orders: DataFrame
    accounts: DataFrame
    products: DataFrame
    reps: DataFrame
    tickets: DataFrame
    budgets: DataFrame


def load_retail(spark: SparkSession, base_dir: str) -> RetailTables:
    """Lazy scans of the retail source tables under ``base_dir``."""
    return RetailTables(
        orders=table_scan(spark, base_dir, "retail_orders"),
        accounts=table_scan(spark, base_dir, "accounts"),
        products=table_scan(spark, base_dir, "products"),
        reps=table_scan(spark, base_dir, "reps"),
        tickets=table_scan(spark, base_dir, "support_tickets"),
        budgets=table_scan(spark, base_dir, "budgets"),
    )


def _money(c) -> F.Column:
    return F.round(c, 2).cast("decimal(18,2)")


def priced_orders_with_products(
    orders: DataFrame, products: DataFrame, as_of: dt.date | str = SALES_AS_OF
) -> DataFrame:
    """Priced orders plus the product attributes the star needs.

    revenue = round(q * list_price * (1 - discount), 2); cost =
    round(q * unit cost, 2); profit is rounded from the unrounded terms, so it
    may differ from revenue - cost by a cent. Half-up decimal rounding; a NULL
    input gives a NULL amount. Repeated order rows stay.
    """
    o = as_of_filter(orders, "order_date", as_of)
    p = products.select(
        "product_id",
        "product_name",
        F.col("category").alias("product_category"),
        "product_type",
        "list_price",
        F.col("cost").alias("unit_cost"),
    )
    j = o.join(p, "product_id", "inner")
    keep = F.lit(1).cast("decimal(3,2)") - F.col("discount_pct")
    gross = F.col("quantity") * F.col("list_price") * keep
    cost = F.col("quantity") * F.col("unit_cost")
    return j.withColumns(
        {
            "unit_price": F.col("list_price"),
            "revenue": _money(gross),
            "cost": _money(cost),
            "profit": _money(gross - cost),
        }
    )


def price_orders(
    orders: DataFrame, products: DataFrame, as_of: dt.date | str = SALES_AS_OF
) -> DataFrame:
    """The sales fact: priced orders on or before the cut-off, 12 columns."""
    return priced_orders_with_products(orders, products, as_of).select(*SALES_FACT_COLUMNS)


def star_flatten(priced: DataFrame, reps: DataFrame, accounts: DataFrame) -> DataFrame:
    """Flattened sales star: product, rep, customer and calendar attributes.

    ``priced`` must carry the product attributes (see
    ``priced_orders_with_products``). Inner joins: an order whose rep or
    customer is NULL or unknown drops out. Calendar attributes come straight
    from the order date, so no calendar join is needed.
    """
    r = reps.select("rep_id", "rep_name", "territory", F.col("title").alias("rep_title"))
    a = accounts.select(
        "customer_id",
        "customer_name",
        F.col("segment").alias("customer_segment"),
        "region",
        "city",
        "state",
    )
    d = F.col("order_date")
    star = priced.join(r, "rep_id", "inner").join(a, "customer_id", "inner")
    return star.select(
        *STAR_COLUMNS[:19],
        F.date_format(d, "MMMM").alias("month_name"),
        F.quarter(d).alias("quarter"),
        F.year(d).alias("year"),
        F.dayofweek(d).alias("day_of_week"),
    )


def sales_star(tables: RetailTables, as_of: dt.date | str = SALES_AS_OF) -> DataFrame:
    priced = priced_orders_with_products(tables.orders, tables.products, as_of)
    return star_flatten(priced, tables.reps, tables.accounts)


# Measures shared by the sales models.


def _sales_measures() -> list[Measure]:
    revenue = Measure("revenue_sum", agg="sum", input="revenue")
    return [
        measure_sum("total_revenue", "revenue", display_name="Total Revenue", format="$2c"),
        measure_sum("total_profit", "profit", display_name="Total Profit", format="$2c"),
        measure_sum("total_cost", "cost", display_name="Total Cost", format="$2c"),
        measure_count("order_count", display_name="Order Count", format="n0"),
        measure_ratio(
            "avg_order_value",
            revenue,
            Measure("rows", agg="count"),
            display_name="Avg Order Value",
            format="$2",
        ),
        measure_ratio(
            "profit_margin",
            Measure("profit_sum", agg="sum", input="profit"),
            revenue,
            display_name="Profit Margin",
            format="%1",
        ),
        measure_filtered_sum(
            "revenue_completed",
            "revenue",
            "order_status = 'Completed'",
            display_name="Revenue Completed",
            format="$2c",
        ),
    ]


def _plain(names: list[str]) -> list[Dimension]:
    return [Dimension(n, f"`{n}`") for n in names]


def sales_model(priced: DataFrame) -> MetricModel:
    """Sales model over the bare priced fact: 5 dimensions, 7 measures."""
    return MetricModel(
        source=priced,
        dimensions=_plain(["order_date", "customer_id", "product_id", "rep_id", "order_status"]),
        measures=_sales_measures(),
        name="sales_metrics",
        comment="Sales KPIs over the priced order fact",
    )


STAR_DIMENSIONS = [
    "order_date",
    "order_status",
    "product_name",
    "product_category",
    "rep_name",
    "territory",
    "customer_name",
    "customer_segment",
    "region",
    "city",
    "state",
    "month_name",
    "quarter",
    "year",
    "day_of_week",
]


# Calendar attributes of the order date: when the date is grouped too, they
# are computed per group rather than added to the grouping key.
ORDER_DATE_PARTS = {
    "month_name": "date_format(order_date, 'MMMM')",
    "quarter": "quarter(order_date)",
    "year": "year(order_date)",
    "day_of_week": "dayofweek(order_date)",
}


def sales_model_full(star: DataFrame) -> MetricModel:
    """Sales model over the flattened star: 15 dimensions, 8 measures."""
    dims = [
        Dimension(n, f"`{n}`", derived_from=("order_date", ORDER_DATE_PARTS[n]))
        if n in ORDER_DATE_PARTS
        else Dimension(n, f"`{n}`")
        for n in STAR_DIMENSIONS
    ]
    return MetricModel(
        source=star,
        dimensions=dims,
        measures=[
            *_sales_measures(),
            measure_sum("total_quantity", "quantity", display_name="Total Quantity", format="n0"),
        ],
        name="sales_metrics_full",
        comment="Sales KPIs over the flattened sales star",
    )
