"""The three-page dashboard: its datasets, its widgets and a one-run refresh.

A refresh stores the three datasets once and builds every widget from them,
so the sales star is scanned once. Widgets that add up additive columns
(revenue by month, tickets by priority, ...) sum the stored dataset; widgets
that show a ratio divide summed additive parts (margin = total profit over
total revenue), which is the measure at the widget's grain. Stored ratios
are never summed or averaged, except by ``dashboard_literal_totals``, which
keeps that wrong second-level arithmetic only to reproduce legacy tiles. The
support averages need the ticket rows and come from the model.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grainwise.functions.text import parse_iso_timestamp
from grainwise.operators.grouping import reaggregate, rollup_ratio
from grainwise.operators.reports import category_breakdown, detail_table, kpi_cards
from grainwise.operators.reports import monthly_series, slicer_options
from grainwise.plans import sales_jobs, support
from grainwise.plans.retail import load_retail, sales_star
from grainwise.plans.support import support_model
from grainwise.session import version_path
from grainwise.sources.tables import publish_view, write_table


def dashboard_literal_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Legacy tiles: summed margins, counted open-ticket rows, summed averages."""
    t = load_retail(spark, base_dir)
    sales_rows = sales_jobs.sales_dataset_frame(sales_star(t))
    support_rows = support_model(t.tickets).query(
        ["created_at", "priority", "status"], support.SUPPORT_MEASURE_NAMES
    )
    sales_tiles = reaggregate(
        sales_rows, [], {"sum_of_margins": "SUM(profit_margin)"}
    ).select(
        "sum_of_margins",
        F.lit(None).cast("long").alias("open_tile"),
        F.lit(None).cast("double").alias("csat_tile"),
        F.lit(None).cast("double").alias("hours_tile"),
    )
    support_tiles = reaggregate(
        support_rows,
        [],
        {
            "open_tile": "COUNT(open_tickets)",
            "csat_tile": "SUM(avg_csat)",
            "hours_tile": "SUM(avg_resolution_hours)",
        },
    ).select(F.lit(None).cast("double").alias("sum_of_margins"), "open_tile", "csat_tile", "hours_tile")
    # Two one-row results side by side: each column is non-NULL in one of them.
    return sales_tiles.unionByName(support_tiles).agg(
        F.max("sum_of_margins").alias("sum_of_margins"),
        F.max("open_tile").alias("open_tile"),
        F.max("csat_tile").alias("csat_tile"),
        F.max("hours_tile").alias("hours_tile"),
    )


# Counter tiles of each page, computed together in one aggregation per page.
EXECUTIVE_TILES = {
    "c_rev": "total_revenue",
    "c_prof": "total_profit",
    "c_ord": "order_count",
    "c_marg": "profit_margin",
}
SUPPORT_TILES = {"c_open": "open_tickets", "c_csat": "avg_csat", "c_reshrs": "avg_resolution_hours"}


def _tile_rows(spark: SparkSession, base_dir: str, ds_sales: DataFrame) -> dict[str, DataFrame]:
    """One row of every counter per page: the measures over all rows at once.

    Sales counters are rolled up from the stored sales dataset's additive
    parts (the margin as total profit over total revenue), so the star is not
    scanned again; the support averages need the ticket rows.
    """
    t = load_retail(spark, base_dir)
    executive = rollup_ratio(
        ds_sales,
        [],
        {"profit_margin": ("total_profit", "total_revenue")},
        carry=["order_count"],
    )
    return {
        "executive_tiles": executive.select(*EXECUTIVE_TILES.values()),
        "support_tiles": kpi_cards(support_model(t.tickets), list(SUPPORT_TILES.values())),
    }


def _widgets(ds: dict[str, DataFrame]) -> dict:
    """Page and widget name -> a function building its result.

    ``ds`` holds the stored datasets and the stored tile rows. Counters are
    read from the tile rows; charts sum the datasets' additive columns, and
    ratio charts divide summed parts (never sum or average stored ratios).
    """
    ds_sales, ds_support, ds_detail = ds["ds_sales"], ds["ds_support"], ds["ds_support_detail"]
    created = parse_iso_timestamp("created_at")
    widgets: dict[tuple[str, str], Callable[[], DataFrame]] = {
        ("executive", name): (lambda c=col: ds["executive_tiles"].select(c))
        for name, col in EXECUTIVE_TILES.items()
    }
    widgets.update({
        ("executive", "w_line"): lambda: monthly_series(
            ds_sales, "order_date", "total_revenue", "month"
        ),
        ("executive", "w_donut"): lambda: category_breakdown(
            ds_sales, "customer_segment", "total_revenue"
        ),
        ("executive", "w_bar_cat"): lambda: category_breakdown(
            ds_sales, "product_category", "total_revenue"
        ),
        ("executive", "w_slicer"): lambda: slicer_options(ds_sales, "year", "year"),
        ("sales", "w_matrix"): lambda: rollup_ratio(
            ds_sales,
            ["rep_name", "quarter_label"],
            {"profit_margin": ("total_profit", "total_revenue")},
            cube=True,
        ).select("rep_name", "quarter_label", "grouping_level", "total_revenue", "profit_margin"),
        ("sales", "w_bar_rep"): lambda: category_breakdown(ds_sales, "rep_name", "total_revenue"),
        ("sales", "w_scatter"): lambda: rollup_ratio(
            ds_sales, ["region"], {"avg_order_value": ("total_revenue", "order_count")}
        ).select("region", "order_count", "avg_order_value", "total_revenue"),
        ("sales", "w_cust_tbl"): lambda: detail_table(
            ds_sales, ["customer_name", "total_revenue", "order_count", "profit_margin"]
        ),
        ("support", "w_bar_pri"): lambda: category_breakdown(ds_support, "priority", "ticket_count"),
        ("support", "w_col_month"): lambda: monthly_series(ds_support, created, "ticket_count", "month"),
        ("support", "w_tbl_detail"): lambda: ds_detail,
    })
    widgets.update(
        {
            ("support", name): (lambda c=col: ds["support_tiles"].select(c))
            for name, col in SUPPORT_TILES.items()
        }
    )
    return widgets


def executive_dashboard_refresh(
    spark: SparkSession, base_dir: str, parallel_jobs: int = 4
) -> DataFrame:
    """Store the three datasets and all eighteen widget results; report their sizes.

    The datasets are written first, then the widgets, up to ``parallel_jobs``
    Spark jobs at a time so small widget jobs share the cluster. Then each is
    published as the view ``dashboard_<page>_<name>``. Returns one
    row per stored result: page ('dataset' for the datasets), name and the
    row count read back from the stored table.
    """
    root = version_path(spark, base_dir, "dashboard")
    datasets = {
        "ds_sales": sales_jobs.sales_dataset(spark, base_dir),
        "ds_support": support.support_dataset(spark, base_dir),
        "ds_support_detail": support.support_ticket_list(spark, base_dir),
    }
    with ThreadPoolExecutor(max_workers=parallel_jobs) as pool:
        stored = dict(
            zip(
                datasets,
                pool.map(lambda n: write_table(datasets[n], f"{root}/{n}"), datasets),
            )
        )
        tiles = _tile_rows(spark, base_dir, stored["ds_sales"])
        stored.update(
            zip(tiles, pool.map(lambda n: write_table(tiles[n], f"{root}/{n}"), tiles))
        )
        widgets = _widgets(stored)
        written = pool.map(
            lambda key: write_table(widgets[key](), "/".join((root, *key))), widgets
        )
        results = [("dataset", n, stored[n]) for n in datasets]
        results += [(page, name, df) for (page, name), df in zip(widgets, written)]
    # Readers move to the new version only when all of it is there.
    for page, name, df in results:
        publish_view(df, f"dashboard_{page}_{name}")
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(page).alias("page"), F.lit(name).alias("name"), "row_count"
        )
        for page, name, df in results
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
