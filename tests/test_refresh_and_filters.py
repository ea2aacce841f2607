"""Refreshing stored results, filters, positions at size, and the claims stream's files."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from grainwise.operators.grouping import materialize_summary
from grainwise.operators.ordering import with_position
from grainwise.operators.periods import variance_metrics
from grainwise.plans import claims_jobs, sales_jobs
from grainwise.plans.claims import claims_model, load_claims
from grainwise.plans.retail import load_retail, priced_orders_with_products
from grainwise.streaming.claims_stream import read_monthly_totals, run_monthly_stream


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_positions_of_many_wide_rows_are_gap_free(spark, adaptive):
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    try:
        n = 1_000_000
        rows = spark.range(n).select(
            (F.col("id") % 1000).alias("key"),
            "id",
            *[F.sha2(F.concat_ws("-", "id", F.lit(i)), 256).alias(f"c{i}") for i in range(3)],
        )
        out = with_position(rows, [F.col("key").desc(), F.col("id").asc()])
        found = out.agg(
            F.count("c0"), F.count_distinct("position"), F.min("position"), F.max("position"),
            F.count("c1"), F.count("c2"),
        ).first()
        assert tuple(found) == (n, n, 1, n, n, n)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)


def test_filters_read_declared_fields_only(spark, sf_tiny):
    model = claims_model(load_claims(spark, sf_tiny))
    with pytest.raises(ValueError, match="unknown field"):
        model.query(["claim_month"], ["claim_count"], where="billed_amount > 1000")
    with pytest.raises(ValueError):
        model.query(["claim_month"], ["claim_count"], where="no_such_field = 1")
    by_synonym = model.query(["claim_year"], ["claim_count"], where="payer = 'Medicare'")
    by_name = model.query(["claim_year"], ["claim_count"], where="insurance_type = 'Medicare'")
    assert sorted(by_synonym.collect()) == sorted(by_name.collect()) != []


def test_refreshed_results_of_two_sources_stay_readable(spark, sf_tiny, sf_small):
    first = claims_jobs.claims_summary_refresh(spark, sf_tiny)
    before = first.count()
    second = claims_jobs.claims_summary_refresh(spark, sf_small)
    again = claims_jobs.claims_summary_refresh(spark, sf_tiny)
    assert first.count() == again.count() == before != second.count()


def test_zero_budget_has_no_variance(spark):
    actual = spark.createDataFrame([("a", 5.0), ("b", 5.0)], "k string, v double")
    budget = spark.createDataFrame([("a", 0.0), ("b", 4.0)], "k string, v double")
    rows = {r.k: r for r in variance_metrics(actual, budget, ["k"], "v", "v").collect()}
    assert rows["a"].variance is None and rows["a"].variance_pct is None
    assert float(rows["b"].variance) == 1.0 and rows["b"].variance_pct == 0.25


def test_reporting_period_takes_an_anchor(spark, sf_tiny):
    row = claims_jobs.reporting_period_claims(spark, sf_tiny, anchor="2024-02-10").first()
    assert (row.days_elapsed, row.days_in_month) == (10, 29)


def test_quota_counts_copied_orders_once(spark, sf_small):
    t = load_retail(spark, sf_small)
    orders = priced_orders_with_products(t.orders.distinct(), t.products)
    known = t.reps.select("rep_id")
    assert sales_jobs.rep_quota_attainment(spark, sf_small).agg(F.sum("order_count")).first()[0] == (
        orders.join(known, "rep_id").count()
    )


def _day(path: str, days_ago: int) -> None:
    modified = os.path.getmtime(path) - days_ago * 86_400
    os.utime(path, (modified, modified))


def test_stream_reads_old_files_and_refuses_replaced_ones(spark, sf_tiny, tmp_path):
    claims = spark.read.parquet(os.path.join(sf_tiny, "claims.parquet"))
    halves = [claims.where(F.col("claim_id") % 2 == i).coalesce(1) for i in range(2)]
    source = tmp_path / "claims"
    source.mkdir()
    for i, half in enumerate(halves):
        half.write.parquet(str(tmp_path / f"half{i}"))
    part = lambda i: next((tmp_path / f"half{i}").glob("part-*.parquet"))
    state = str(tmp_path / "state")
    shutil.copy(part(0), source / "a.parquet")
    run_monthly_stream(spark, str(source), state)
    shutil.copy(part(1), source / "b.parquet")
    _day(source / "b.parquet", 30)
    run_monthly_stream(spark, str(source), state)
    total = read_monthly_totals(spark, state).agg(F.sum("claim_rows")).first()[0]
    assert total == claims.count()
    shutil.copy(part(1), source / "a.parquet")
    with pytest.raises(RuntimeError, match="replaced or removed"):
        run_monthly_stream(spark, str(source), state)


def test_trends_read_the_facts_once(spark, sf_tiny):
    # Everything after the stored period totals works without the source files.
    assert sales_jobs.sales_trend(spark, sf_tiny).inputFiles() == []


def test_slicer_year_reaches_the_scan(spark, sf_tiny, capsys):
    sales_jobs.sales_slicer_filter(spark, sf_tiny).explain("formatted")
    assert "GreaterThanOrEqual(order_date,2024-01-01)" in capsys.readouterr().out


def test_a_stored_fine_summary_equals_the_query(spark, sf_tiny):
    m = claims_model(load_claims(spark, sf_tiny))
    dims, measures = ["claim_month", "specialty"], ["total_billed", "claim_count", "unique_patients"]
    stored = materialize_summary(m, dims, measures, sf_tiny, "fine_summary", small_groups=True)
    assert sorted(map(str, stored.collect())) == sorted(map(str, m.query(dims, measures).collect()))
