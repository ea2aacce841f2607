"""Sources, sinks and report operators on small frames built here, plus the
claims model's join by condition (the calendar) against the tables."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from grainwise import Dimension, MetricModel, measure_count, measure_sum
from grainwise.operators.grouping import pivot_matrix, reaggregate
from grainwise.operators.measures import Measure, measure_ratio
from grainwise.operators.ordering import order_metrics, recent_detail
from grainwise.operators.reports import category_breakdown, detail_table, monthly_series
from grainwise.operators.reports import slicer_filter, slicer_options
from grainwise.plans.claims import claims_model, load_claims
from grainwise.sources.tables import conform_schema, inline_lookup, publish_view, row_count_audit
from grainwise.sources.tables import save_table, write_table
from tests.sqlcheck import compare

ORDERS = "id bigint, region string, day date, amount decimal(10,2), cost decimal(10,2)"
ROWS = [
    (1, "West", dt.date(2024, 1, 3), Decimal("100.00"), Decimal("40.00")),
    (2, "West", dt.date(2024, 1, 9), Decimal("300.00"), Decimal("290.00")),
    (3, "East", dt.date(2024, 2, 1), Decimal("50.00"), Decimal("10.00")),
    (4, None, dt.date(2024, 2, 5), Decimal("10.00"), None),
    (4, None, dt.date(2024, 2, 5), Decimal("10.00"), None),  # an exact repeat
]


@pytest.fixture()
def orders(spark):
    return spark.createDataFrame(ROWS, ORDERS)


def test_inline_lookup_keeps_nulls_and_unmatched_rows(orders):
    out = inline_lookup(orders, [("West", "W"), ("East", None)], "region string, code string", "region")
    codes = sorted((r.id, r.code) for r in out.collect())
    assert codes == [(1, "W"), (2, "W"), (3, None), (4, None), (4, None)]


def test_conform_schema_orders_and_casts_and_refuses_missing(orders):
    out = conform_schema(orders, "amount decimal(18,2), id int, region string")
    assert [f.dataType.simpleString() for f in out.schema] == ["decimal(18,2)", "int", "string"]
    with pytest.raises(ValueError, match="lacks declared columns"):
        conform_schema(orders, "id bigint, missing string")


def test_write_replaces_whole_and_save_table_round_trip(spark, orders):
    folder = tempfile.mkdtemp(prefix="write-")
    path = os.path.join(folder, "orders")
    write_table(orders, path)
    again = write_table(orders.filter("id < 3"), path)
    assert sorted(r.id for r in again.collect()) == [1, 2]
    db = "grainwise_test_db"
    stored = save_table(orders, f"{db}.orders", comment="made-up orders for the test")
    assert stored.count() == 5
    assert save_table(orders.limit(0), f"{db}.orders").count() == 0


def test_views_stack_on_views(spark, orders):
    publish_view(orders, "orders_view")
    big = publish_view(spark.table("orders_view").filter("amount >= 100"), "big_orders_view")
    assert sorted(r.id for r in big.collect()) == [1, 2]
    counts = {r.table_name: r.row_count for r in row_count_audit({"all": orders, "big": big}).collect()}
    assert counts == {"all": 5, "big": 2}


def test_literal_reaggregation_differs_from_the_measure(orders):
    m = MetricModel(
        source=orders,
        dimensions=[Dimension("region", "region"), Dimension("day", "day")],
        measures=[
            measure_sum("revenue", "amount"),
            measure_ratio(
                "margin",
                Measure("p", agg="sum", input="amount - cost"),
                Measure("r", agg="sum", input="amount"),
            ),
        ],
    )
    dataset = m.query(["region", "day"], ["revenue", "margin"])
    literal = reaggregate(dataset, [], {"summed": "SUM(margin)", "rows": "COUNT(margin)"}).first()
    true_margin = m.query([], ["margin"]).first().margin
    assert literal.rows == 3
    assert literal.summed == pytest.approx(0.6 + 1 / 30 + 0.8)
    # Rows with a NULL cost have no profit but still count as revenue.
    assert true_margin == pytest.approx(110 / 470)


def test_slicers_and_breakdowns(orders):
    options = {r.region: r.row_count for r in slicer_options(orders, "region", "region").collect()}
    assert options == {"West": 2, "East": 1, None: 2}
    some = slicer_options(orders, "region", "region", F.col("amount") > 60).collect()
    assert {r.region: r.row_count for r in some} == {"West": 2, "East": 0, None: 0}
    kept = slicer_filter(orders, {"region": ["West", "East"], "day": dt.date(2024, 1, 9)})
    assert sorted(r.id for r in kept.collect()) == [2]
    counts = {r.region: r.n for r in category_breakdown(orders, "region", None, "n").collect()}
    assert counts == {"West": 2, "East": 1, None: 2}
    months = {r.month: r.amount for r in monthly_series(orders, "day", "amount").collect()}
    assert months == {dt.date(2024, 1, 1): Decimal("400.00"), dt.date(2024, 2, 1): Decimal("70.00")}
    assert detail_table(orders, ["id"]).count() == 5


def test_pivot_matrix_leaves_empty_cells_null(orders):
    key = F.date_format("day", "yyyy_MM")
    out = {r.region: r for r in pivot_matrix(
        orders, ["region"], key, ["2024_01", "2024_02", "2024_03"], {"rev": "amount"}).collect()}
    assert out["West"]["2024_01_rev"] == Decimal("400.00")
    assert out["West"]["2024_02_rev"] is None and out["East"]["2024_03_rev"] is None


def test_sorting_helpers(orders):
    ids = [r.id for r in order_metrics(orders, [F.col("amount").desc(), F.col("id")]).collect()]
    assert ids == [2, 1, 3, 4, 4]
    newest = [r.id for r in recent_detail(orders, "day", "id").collect()]
    assert newest == [4, 4, 3, 2, 1]


def test_model_join_by_condition_reads_the_calendar(spark, sf_small):
    m = claims_model(load_claims(spark, sf_small))
    out = m.query(["is_weekend", "day_name"], ["total_billed", "claim_count"])
    assert "Join" in out._jdf.queryExecution().optimizedPlan().toString()
    compare(
        out,
        sf_small,
        """SELECT dayofweek(claim_date) IN (0, 6) AS is_weekend, dayname(claim_date) AS day_name,
                  sum(billed_amount) AS total_billed, count(DISTINCT claim_id) AS claim_count
           FROM claims GROUP BY 1, 2""",
    )


def test_counts_and_sums_over_a_model_without_lookups(orders):
    m = MetricModel(
        source=orders,
        dimensions=[Dimension("region", "region")],
        measures=[measure_count("n"), measure_sum("revenue", "amount")],
    )
    out = {r.region: (r.n, r.revenue) for r in m.query(["region"], ["n", "revenue"]).collect()}
    assert out[None] == (2, Decimal("20.00"))


def test_command_line_resolves_jobs():
    from grainwise.__main__ import resolve
    from grainwise.plans.claims_jobs import claims_metrics
    from grainwise.streaming.claims_stream import claims_monthly_stream

    assert resolve("claims_jobs.claims_metrics") is claims_metrics
    assert resolve("streaming.claims_stream.claims_monthly_stream") is claims_monthly_stream
    with pytest.raises(SystemExit):
        resolve("claims_jobs.no_such_job")
    with pytest.raises(SystemExit):
        resolve("claims_metrics")


def test_partitioned_write_replaces_the_whole_table(spark, orders):
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        path = os.path.join(tempfile.mkdtemp(prefix="write-"), "orders")
        write_table(orders, path, partition_by=["region"])
        again = write_table(orders.filter("region = 'East'"), path, partition_by=["region"])
        assert sorted(r.id for r in again.collect()) == [3]
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


def test_period_shares_need_no_window_over_members(spark, orders):
    from grainwise.operators.periods import share_trend

    out = share_trend(orders, "day", "region", {"total": "amount"}, step_months=1)
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan
    rows = {(r.region, r.period_start): r for r in out.collect()}
    jan, feb = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    assert rows[("West", jan)].total == Decimal("400.00") and rows[("West", jan)].total_share == 1.0
    assert rows[("West", feb)].total == Decimal("0.00")
    assert rows[("East", feb)].total_share == pytest.approx(50 / 70)
