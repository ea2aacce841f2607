"""The metric model on small frames built here: query rules, NULL and empty
cases, lookups, subtotals and the two-stage distinct plan against brute force."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from grainwise import Dimension, Join, MetricModel
from grainwise.operators.grouping import measure_aware_agg, metric_by_time, metric_subtotals
from grainwise.operators.grouping import rollup_ratio
from grainwise.operators.measures import Measure, measure_avg, measure_composed, measure_count
from grainwise.operators.measures import measure_distinct, measure_filtered_count
from grainwise.operators.measures import measure_filtered_distinct, measure_filtered_sum
from grainwise.operators.measures import measure_ratio, measure_sum, ratio_of

FACT = "order_id bigint, cust bigint, region string, status string, amount decimal(10,2), qty int"
LOOKUP = "cust bigint, segment string"


def _model(spark, rows, lookup_rows=((1, "Enterprise"), (2, "SMB"))):
    fact = spark.createDataFrame(rows, FACT)
    lookup = spark.createDataFrame(list(lookup_rows), LOOKUP)
    return MetricModel(
        source=fact,
        joins=[Join("acct", lookup, using=("cust",))],
        dimensions=[
            Dimension("region", "region", "Region", ("area",)),
            Dimension("status", "status"),
            Dimension("segment", "acct.segment"),
        ],
        measures=[
            measure_sum("revenue", "amount", display_name="Revenue", synonyms=("sales",)),
            measure_count("orders"),
            measure_filtered_sum("done_revenue", "amount", "status = 'Done'"),
            measure_filtered_count("open_orders", "status <> 'Done'"),
            measure_distinct("customers", "cust"),
            measure_filtered_distinct("done_customers", "cust", "status = 'Done'"),
            measure_avg("avg_qty", "qty"),
            measure_ratio(
                "avg_amount", Measure("s", agg="sum", input="amount"), Measure("c", agg="count")
            ),
            ratio_of("revenue_per_customer", "revenue", "customers"),
        ],
    )


ROWS = [
    (1, 1, "West", "Done", Decimal("10.00"), 1),
    (2, 1, "West", "Open", Decimal("20.00"), 2),
    (3, 2, "East", "Done", Decimal("0.00"), None),
    (4, 3, "East", None, Decimal("5.00"), 4),  # customer 3 has no lookup row
    (5, None, None, "Done", None, 5),
]


def test_measure_as_grouping_key_is_refused(spark):
    m = _model(spark, ROWS)
    with pytest.raises(ValueError, match="grouping key"):
        m.query(["revenue"], ["orders"])


def test_measure_in_filter_is_refused(spark):
    m = _model(spark, ROWS)
    with pytest.raises(ValueError, match="filter"):
        m.query(["region"], ["orders"], where="revenue > 10")


def test_unknown_and_summed_fields_are_refused(spark):
    m = _model(spark, ROWS)
    with pytest.raises(ValueError, match="unknown field"):
        m.query(["nope"], ["orders"])
    with pytest.raises(ValueError, match="aggregating a measure"):
        m.query(["region"], ["SUM(revenue)"])
    with pytest.raises(ValueError, match="not a measure"):
        m.query([], ["region"])
    with pytest.raises(ValueError, match="bare"):
        m.query(["region"], ["orders"], derived={"x": "revenue * 2"})


def test_cyclic_measures_are_refused(spark):
    fact = spark.createDataFrame([], FACT)
    with pytest.raises(ValueError, match="cycle"):
        MetricModel(
            source=fact,
            dimensions=[],
            measures=[
                measure_composed("a", "b + 1", ["b"]),
                measure_composed("b", "a + 1", ["a"]),
            ],
        )


def test_grand_total_over_no_rows_is_one_row(spark):
    m = _model(spark, [])
    row = m.query([], ["revenue", "orders", "customers", "avg_amount", "done_revenue"]).collect()
    assert len(row) == 1
    r = row[0]
    assert r.revenue is None and r.orders == 0 and r.customers == 0
    assert r.avg_amount is None and r.done_revenue is None


def test_null_and_zero_cases(spark):
    m = _model(spark, ROWS)
    out = {
        r.region: r
        for r in m.query(
            ["region"],
            ["revenue", "orders", "done_revenue", "open_orders", "customers", "avg_qty",
             "revenue_per_customer"],
        ).collect()
    }
    assert out["West"].revenue == Decimal("30.00") and out["West"].orders == 2
    assert out["West"].open_orders == 1 and out["West"].avg_qty == 1.5
    # NULL status is a row but not an open order; NULL quantity is skipped.
    assert out["East"].open_orders == 0 and out["East"].avg_qty == 4.0
    # A group whose only row has a NULL amount sums to NULL; customers NULL gives 0.
    assert out[None].revenue is None and out[None].customers == 0
    assert out[None].revenue_per_customer is None
    assert out[None].done_revenue is None


def test_synonyms_and_display_names_resolve(spark):
    m = _model(spark, ROWS)
    df = m.query(["area"], ["sales"])
    assert df.columns == ["region", "revenue"]
    assert df.schema["revenue"].metadata["display_name"] == "Revenue"
    assert df.schema["revenue"].metadata["additive"] is True


def test_filter_on_dimension_not_in_output_and_group_expression(spark):
    m = _model(spark, ROWS)
    rows = m.query(
        [("big", "region = 'West'")], ["orders"], where="status = 'Done'"
    ).collect()
    assert sorted((r.big, r.orders) for r in rows if r.big is not None) == [(False, 1), (True, 1)]


def test_unmatched_lookup_keeps_row_with_null_attribute(spark):
    m = _model(spark, ROWS)
    out = {r.segment: r.orders for r in m.query(["segment"], ["orders"]).collect()}
    assert out == {"Enterprise": 2, "SMB": 1, None: 2}


def test_only_needed_lookups_are_joined(spark):
    m = _model(spark, ROWS)
    plan_without = m.query(["region"], ["revenue"])._jdf.queryExecution().optimizedPlan().toString()
    plan_with = m.query(["segment"], ["revenue"])._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan_without
    assert "Join" in plan_with


def test_duplicate_lookup_key_fails_the_opt_in_check(spark):
    m = _model(spark, ROWS, lookup_rows=((1, "Enterprise"), (1, "SMB")))
    with pytest.raises(ValueError, match="repeated keys"):
        m.assert_unique_lookups()


def test_subtotals_tell_null_members_from_totals(spark):
    m = _model(spark, ROWS)
    rows = metric_subtotals(m, ["region"], ["status"], ["orders", "customers"]).collect()
    levels = {(r.region, r.status, r.grouping_level): r for r in rows}
    assert levels[(None, None, 3)].orders == 5
    assert levels[(None, "Done", 0)].orders == 1  # a NULL region is a member, level 0
    assert levels[(None, "Done", 2)].orders == 3  # status total over all regions
    west = [r for r in rows if r.region == "West" and r.grouping_level == 0]
    assert sum(r.orders for r in west) == levels[("West", None, 1)].orders


def test_distinct_counts_of_groups_can_exceed_the_total(spark):
    m = _model(spark, ROWS)
    by_status = m.query(["status"], ["customers"]).collect()
    total = m.query([], ["customers"]).first().customers
    assert sum(r.customers for r in by_status) > total


def test_rollup_ratio_refuses_parts_that_do_not_add_up(spark):
    m = _model(spark, ROWS)
    summary = m.query(["region", "status"], ["revenue", "customers", "orders"])
    with pytest.raises(ValueError, match="does not add up"):
        rollup_ratio(summary, ["region"], {"x": ("revenue", "customers")})
    ok = rollup_ratio(summary, ["region"], {"avg": ("revenue", "orders")})
    direct = {r.region: r.avg_amount for r in m.query(["region"], ["avg_amount"]).collect()}
    for r in ok.collect():
        assert r.avg == pytest.approx(direct[r.region]) if direct[r.region] else r.avg is None


def test_measure_aware_aggregate(spark):
    m = _model(spark, ROWS)
    out = measure_aware_agg(m, ["region"], ["SUM(revenue)", "AVG(avg_amount)"])
    assert out.columns == ["region", "revenue", "avg_amount"]
    for bad in ["COUNT(DISTINCT revenue)", "STDDEV(revenue)", "median(revenue)", "VARIANCE(orders)"]:
        with pytest.raises(ValueError):
            measure_aware_agg(m, ["region"], [bad])


def _brute_force(rows):
    """Per (region, status): rows, amount sum, distinct customers, distinct done
    customers, distinct orders with qty > 2, sum of qty where Done."""
    out = defaultdict(lambda: [0, None, set(), set(), set(), None])
    for order_id, cust, region, status, amount, qty in rows:
        g = out[(region, status)]
        g[0] += 1
        if amount is not None:
            g[1] = amount if g[1] is None else g[1] + amount
        if cust is not None:
            g[2].add(cust)
            if status == "Done":
                g[3].add(cust)
        if order_id is not None and qty is not None and qty > 2:
            g[4].add(order_id)
        if status == "Done" and qty is not None:
            g[5] = qty if g[5] is None else g[5] + qty
    return {
        k: (v[0], v[1], len(v[2]), len(v[3]), len(v[4]), v[5]) for k, v in out.items()
    }


def test_staged_distinct_plan_matches_brute_force(spark):
    rng = random.Random(7)
    regions = ["West", "East", None]
    statuses = ["Done", "Open", None]
    rows = []
    for i in range(400):
        order_id = rng.choice([None, rng.randint(1, 120)])
        cust = rng.choice([None, *range(1, 15)])
        amount = rng.choice([None, Decimal(rng.randint(0, 9999)) / 100])
        qty = rng.choice([None, *range(0, 6)])
        rows.append((order_id, cust, rng.choice(regions), rng.choice(statuses), amount, qty))
    rows += rows[:30]  # repeated rows count each time
    fact = spark.createDataFrame(rows, FACT)
    m = MetricModel(
        source=fact,
        dimensions=[Dimension("region", "region"), Dimension("status", "status")],
        measures=[
            measure_count("n"),
            measure_sum("amount_sum", "amount"),
            measure_distinct("customers", "cust"),
            measure_filtered_distinct("done_customers", "cust", "status = 'Done'"),
            measure_filtered_distinct("big_orders", "order_id", "qty > 2"),
            measure_filtered_sum("done_qty", "qty", "status = 'Done'"),
        ],
    )
    got = m.query(
        ["region", "status"],
        ["n", "amount_sum", "customers", "done_customers", "big_orders", "done_qty"],
    )
    assert "Expand" not in got._jdf.queryExecution().executedPlan().toString()
    want = _brute_force(rows)
    result = {(r.region, r.status): tuple(r)[2:] for r in got.collect()}
    assert result == want
    total = m.query([], ["customers", "big_orders", "n"]).first()
    assert total.n == len(rows)
    assert total.customers == len({r[1] for r in rows if r[1] is not None})


def test_claim_level_types_are_kept_by_the_staged_plan(spark):
    fact = spark.createDataFrame(ROWS, FACT)
    m = MetricModel(
        source=fact,
        dimensions=[Dimension("region", "region")],
        measures=[
            measure_sum("revenue", "amount"),
            measure_sum("units", "qty"),
            measure_distinct("customers", "cust"),
            measure_distinct("orders", "order_id"),
            measure_avg("avg_qty", "qty"),
        ],
    )
    df = m.query(["region"], ["revenue", "units", "customers", "orders", "avg_qty"])
    types = {f.name: f.dataType.simpleString() for f in df.schema}
    assert types == {
        "region": "string",
        "revenue": "decimal(20,2)",
        "units": "bigint",
        "customers": "bigint",
        "orders": "bigint",
        "avg_qty": "double",
    }


def test_time_grain_query(spark):
    fact = spark.createDataFrame(
        [(dt.date(2024, 1, 5), 1), (dt.date(2024, 1, 30), 2), (dt.date(2024, 2, 1), 3)],
        "d date, v int",
    )
    m = MetricModel(
        source=fact, dimensions=[Dimension("d", "d")], measures=[measure_sum("total", "v")]
    )
    out = {r[0]: r[1] for r in metric_by_time(m, "d", "MM", ["total"], "month").collect()}
    assert out == {dt.date(2024, 1, 1): 3, dt.date(2024, 2, 1): 3}


def test_describe_lists_every_field(spark):
    m = _model(spark, ROWS)
    rows = {r.name: r for r in m.describe().collect()}
    assert len(rows) == 3 + 9
    assert rows["region"].kind == "dimension" and rows["region"].synonyms == ["area"]
    assert rows["revenue"].definition == "sum(amount)" and rows["revenue"].additive == "true"
    assert rows["done_customers"].definition == "count(DISTINCT cust) FILTER (WHERE status = 'Done')"
    assert "NULLIF" in rows["revenue_per_customer"].definition


def test_subtotals_over_no_rows_have_no_grand_total(spark):
    m = _model(spark, [])
    assert metric_subtotals(m, ["region"], ["status"], ["orders", "revenue"]).count() == 0
    assert m.query([], ["orders"]).count() == 1


def test_staged_plan_carries_averages_minimums_and_maximums(spark):
    rng = random.Random(11)
    rows = [
        (rng.randint(1, 40), rng.choice([None, *range(1, 9)]), rng.choice(["West", "East", None]),
         rng.choice(["Done", "Open"]), rng.choice([None, Decimal(rng.randint(0, 500)) / 10]),
         rng.choice([None, *range(0, 7)]))
        for _ in range(300)
    ]
    fact = spark.createDataFrame(rows, FACT)
    m = MetricModel(
        source=fact,
        dimensions=[Dimension("region", "region")],
        measures=[
            measure_distinct("customers", "cust"),
            measure_distinct("orders", "order_id"),
            measure_avg("avg_qty", "qty"),
            Measure("low", agg="min", input="amount"),
            Measure("high", agg="max", input="amount", where="status = 'Done'"),
        ],
    )
    got = {r.region: r for r in m.query(["region"], ["customers", "orders", "avg_qty", "low", "high"]).collect()}
    for region in {r[2] for r in rows}:
        part = [r for r in rows if r[2] == region]
        qty = [r[5] for r in part if r[5] is not None]
        amounts = [r[4] for r in part if r[4] is not None]
        done = [r[4] for r in part if r[4] is not None and r[3] == "Done"]
        g = got[region]
        assert g.customers == len({r[1] for r in part if r[1] is not None})
        assert g.orders == len({r[0] for r in part})
        assert g.avg_qty == (pytest.approx(sum(qty) / len(qty)) if qty else None)
        assert g.low == (min(amounts) if amounts else None)
        assert g.high == (max(done) if done else None)


def _orders_model(fact):
    return MetricModel(
        source=fact,
        dimensions=[Dimension("region", "region"), Dimension("status", "status")],
        measures=[
            measure_sum("revenue", "amount"),
            measure_distinct("customers", "cust"),
            measure_filtered_distinct("done_orders", "order_id", "status = 'Done'"),
            measure_filtered_distinct("big_orders", "order_id", "qty > 2"),
        ],
    )


def _aggregates_by_key(df, key):
    """Lines of the optimized plan that group by ``key``."""
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    lines = [line for line in plan.splitlines() if "Aggregate [" in line]
    return [line for line in lines if key in line.split("Aggregate [")[1].split("]")[0]]


def test_sums_are_not_held_once_per_counted_key(spark):
    m = _orders_model(spark.createDataFrame(ROWS, FACT))
    by_region = m.query(["region"], ["revenue", "customers", "done_orders", "big_orders"])
    keyed = _aggregates_by_key(by_region, "__in")
    assert len(keyed) == 2 and not any("sum(" in line for line in keyed)


def test_small_groups_give_the_same_rows_in_one_shuffle(spark):
    m = _orders_model(spark.createDataFrame(ROWS * 2, FACT))
    dims, measures = ["region", "status"], ["revenue", "customers", "done_orders", "big_orders"]
    small = m.query(dims, measures, small_groups=True)
    assert small._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert sorted(map(str, small.collect())) == sorted(map(str, m.query(dims, measures).collect()))


def test_a_grand_total_holds_no_sums_per_counted_key(spark):
    m = _orders_model(spark.createDataFrame(ROWS, FACT))
    total = m.query([], ["revenue", "customers", "done_orders", "big_orders"])
    assert not any("sum(" in line for line in _aggregates_by_key(total, "__in") if "Aggregate [__in" in line)
    assert total.first().customers == len({row[1] for row in ROWS if row[1] is not None})
