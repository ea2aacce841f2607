"""Jobs over the sf0.01 tables: invariants, plans, reruns and the stream."""

from __future__ import annotations

import os
import random
import shutil
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from grainwise.operators.audit import assert_keys_pass, key_uniqueness
from grainwise.operators.ordering import with_position
from grainwise.plans import claims_jobs, sales_jobs, support
from grainwise.plans.claims import CLAIMS_MEASURE_NAMES, claims_model, load_claims
from grainwise.streaming.claims_stream import read_monthly_totals, run_monthly_stream
from tests.sqlcheck import compare, run_sql


def _rows(df) -> list:
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_additive_months_add_up_to_the_grand_total(spark, sf_small):
    by_month = claims_jobs.claims_metrics(spark, sf_small)
    total = claims_jobs.claims_grand_total(spark, sf_small).first()
    sums = by_month.agg(F.sum("total_billed"), F.sum("total_los_days"), F.sum("claim_count")).first()
    assert sums[0] == total.total_billed and sums[1] == total.total_los_days
    assert sums[2] >= total.claim_count  # a claim can sit in two months only if its rows differ


def test_adding_a_dimension_keeps_additive_totals(spark, sf_small):
    by_cat = {r.product_category: r.total_revenue for r in sales_jobs.sales_by_category(spark, sf_small).collect()}
    ds = sales_jobs.sales_dataset(spark, sf_small)
    finer = {r[0]: r[1] for r in ds.groupBy("product_category").agg(F.sum("total_revenue")).collect()}
    assert finer == by_cat


def test_subtotal_levels_equal_direct_queries(spark, sf_small):
    sub = sales_jobs.rep_quarter_subtotals(spark, sf_small)
    reps = {r.rep_name: r.total_revenue for r in sales_jobs.revenue_by_rep(spark, sf_small).collect()}
    level1 = {r.rep_name: r.total_revenue for r in sub.filter("grouping_level = 1").collect()}
    assert level1 == reps
    cells = sub.filter("grouping_level = 0").groupBy("rep_name").agg(F.sum("total_revenue").alias("t"))
    assert {r.rep_name: r.t for r in cells.collect()} == reps
    grand = sub.filter("grouping_level = 3").first()
    kpis = sales_jobs.executive_kpis(spark, sf_small).first()
    assert grand.total_revenue == kpis.total_revenue
    assert grand.profit_margin == pytest.approx(kpis.profit_margin)


def test_rolled_up_rate_equals_the_model_rate(spark, sf_small):
    rolled = {r.facility_region: r.payment_rate for r in claims_jobs.summary_rollup_ratio(spark, sf_small).collect()}
    m = claims_model(load_claims(spark, sf_small))
    direct = {r.facility_region: r.payment_rate for r in m.query(["facility_region"], ["payment_rate"]).collect()}
    assert rolled.keys() == direct.keys()
    for k, v in direct.items():
        assert rolled[k] == pytest.approx(v)


def test_trend_series_has_no_gaps(spark, sf_small):
    trend = sales_jobs.sales_trend(spark, sf_small)
    per_cat = trend.groupBy("product_category").agg(F.count(F.lit(1)).alias("n")).collect()
    months = trend.select("month").distinct().count()
    assert all(r.n == months for r in per_cat)


def test_date_roles_cover_rows_with_a_date(spark, sf_small):
    roles = claims_jobs.claims_by_date_role(spark, sf_small)
    got = {r.date_role: r.t for r in roles.groupBy("date_role").agg(F.sum("total_billed").alias("t")).collect()}
    _, rows = run_sql(sf_small, """
        SELECT sum(billed_amount) FILTER (WHERE discharge_date IS NOT NULL),
               sum(billed_amount) FILTER (WHERE posted_date IS NOT NULL), sum(billed_amount)
        FROM claims""")
    discharge, posting, admit = rows[0]
    assert got == {"admit": admit, "discharge": discharge, "posting": posting}


def test_no_python_and_no_unused_joins(spark, sf_small):
    for df in [
        claims_jobs.claims_metrics(spark, sf_small),
        claims_jobs.claims_summary_view(spark, sf_small),
        sales_jobs.sales_dataset(spark, sf_small),
        support.clean_tickets(spark, sf_small),
    ]:
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan
    quarter_plan = _plan(claims_jobs.claims_by_quarter(spark, sf_small))
    assert "Join" not in quarter_plan
    payer_plan = _plan(claims_jobs.claims_by_payer_year(spark, sf_small))
    assert payer_plan.count("Join") == 1  # patients only


def test_filters_and_projection_reach_the_scan(spark, sf_small):
    plan = _plan(sales_jobs.sales_by_category(spark, sf_small))
    assert "LessThanOrEqual(order_date,2025-12-31)" in plan
    assert "order_id" not in plan.split("retail_orders")[1].split("ReadSchema")[1].split("\n")[0]


def test_positions_match_a_brute_force_ranking(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["2024-01-0" + str(d) for d in range(1, 6)] + [None, "tbd"]), rng.randint(1, 60))
            for _ in range(500)]
    df = spark.createDataFrame(rows, "created_at string, ticket_id bigint").repartition(7)
    order = [F.col("created_at").desc_nulls_last(), F.col("ticket_id").asc_nulls_last()]
    got = [(r.position, r.created_at, r.ticket_id) for r in with_position(df, order, num_partitions=5).collect()]
    brute = sorted(rows, key=lambda r: (r[0] is None, tuple(-ord(c) for c in (r[0] or "")), r[1]))
    want = [(i + 1, c, t) for i, (c, t) in enumerate(brute)]
    assert sorted(got) == want
    w = Window.orderBy(*order)
    ref = df.select(F.row_number().over(w).alias("p"), "created_at", "ticket_id")
    assert sorted(tuple(r) for r in ref.collect()) == want


def test_ticket_list_positions_are_contiguous(spark, sf_small):
    positions = [r.position for r in support.support_ticket_list(spark, sf_small).select("position").collect()]
    assert sorted(positions) == list(range(1, len(positions) + 1))


def test_summary_refresh_is_repeatable(spark, sf_small):
    first = _rows(claims_jobs.claims_summary_refresh(spark, sf_small))
    again = _rows(claims_jobs.claims_summary_refresh(spark, sf_small))
    assert first == again
    refreshed = claims_jobs.claims_summary_refresh(spark, sf_small)
    assert refreshed.schema["unique_patients"].metadata["additive"] is False


def test_sales_fact_rerun_gives_the_same_table(spark, sf_small):
    a = _rows(sales_jobs.sales_fact_build(spark, sf_small))
    b = _rows(sales_jobs.sales_fact_build(spark, sf_small))
    assert a == b


def test_lookup_key_check_fails_on_repeated_lookup_keys(spark):
    good = spark.createDataFrame([(1,), (2,)], "k bigint")
    bad = spark.createDataFrame([(1,), (1,), (None,)], "k bigint")
    report = key_uniqueness([("facts", "k", bad), ("lookup", "k", good), ("lookup2", "k", bad)])
    rows = {r.table_name: r for r in report.collect()}
    assert rows["lookup2"].repeated_keys == 1 and rows["lookup2"].null_keys == 1
    assert rows["lookup"].passed
    assert_keys_pass(report, ["lookup"])
    with pytest.raises(ValueError, match="lookup2"):
        assert_keys_pass(report, ["lookup", "lookup2"])


def test_estimated_patients_within_five_percent(spark, sf_small):
    est = {r.month: r for r in claims_jobs.approx_unique_patients(spark, sf_small).collect()}
    _, exact = run_sql(sf_small, """
        SELECT CAST(date_trunc('month', claim_date) AS DATE), count(DISTINCT patient_id), count(*)
        FROM claims GROUP BY 1""")
    assert len(exact) == len(est)
    for month, n, rows in exact:
        assert abs(est[month].estimated_patients - n) <= 0.05 * n
        assert est[month].claim_rows == rows


def test_formatted_metrics_text_and_metadata(spark, sf_small):
    df = claims_jobs.formatted_claims_metrics(spark, sf_small)
    assert df.columns == ["insurance_type", "total_billed", "claim_count", "payment_rate",
                          "total_billed_text", "claim_count_text", "payment_rate_text"]
    assert "billed" in df.schema["total_billed"].metadata["synonyms"]
    assert df.schema["claim_count"].metadata["display_name"] == "Claim Count"
    for r in df.collect():
        if r.payment_rate is not None:
            assert r.payment_rate_text == f"{round(r.payment_rate * 100 + 1e-12, 1):.1f}%"
        assert r.total_billed_text.startswith("$")


def test_measure_aware_aggregate_refuses_spread_statistics(spark, sf_small):
    from grainwise.operators.grouping import measure_aware_agg

    m = claims_model(load_claims(spark, sf_small))
    for text in ["COUNT(DISTINCT claim_count)", "STDDEV(total_billed)", "VAR_SAMP(payment_rate)",
                 "MEDIAN(total_billed)"]:
        with pytest.raises(ValueError):
            measure_aware_agg(m, ["insurance_type"], [text])


def test_all_twenty_measures_in_long_form(spark, sf_small):
    long = claims_jobs.metric_table_long(spark, sf_small)
    years = long.select("claim_year").distinct().count()
    assert long.count() == 20 * years
    assert set(r.metric_name for r in long.select("metric_name").distinct().collect()) == set(CLAIMS_MEASURE_NAMES)


def _copy_claims_in_parts(src_dir: str, dst: str, parts: int) -> list:
    """Split the claims table into files ``parts`` ways, by row position."""
    import pyarrow.parquet as pq

    table = pq.read_table(os.path.join(src_dir, "claims.parquet"))
    step = (table.num_rows + parts - 1) // parts
    return [table.slice(i * step, step) for i in range(parts)]


def test_stream_keeps_month_totals_current_and_survives_restart(spark, sf_small):
    import pyarrow.parquet as pq

    work = tempfile.mkdtemp(prefix="claims-stream-")
    source = os.path.join(work, "claims")
    os.makedirs(source)
    state = os.path.join(work, "state")
    chunks = _copy_claims_in_parts(sf_small, source, 3)
    # Late arrivals first: the newest chunk lands before older months.
    order = [2, 0, 1]
    try:
        for n, i in enumerate(order):
            pq.write_table(chunks[i], os.path.join(source, f"part-{n}.parquet"))
            run_monthly_stream(spark, source, state, once=True)
        result = read_monthly_totals(spark, state)
        sql = """SELECT CAST(date_trunc('month', claim_date) AS DATE) AS month, count(*) AS claim_rows,
                 sum(billed_amount) AS total_billed, count(DISTINCT claim_id) AS claim_count,
                 count(DISTINCT claim_id) FILTER (WHERE claim_status = 'Denied') AS denied_claims
                 FROM claims GROUP BY 1"""
        compare(result, sf_small, sql)
        # A restart with nothing new neither loses nor double counts rows.
        run_monthly_stream(spark, source, state, once=True)
        compare(read_monthly_totals(spark, state), sf_small, sql)
    finally:
        shutil.rmtree(work)


def test_resolution_percentiles_against_exact_ranks(spark, sf_small):
    out = {r.priority: r for r in support.ticket_resolution_hours(spark, sf_small).collect()}
    tickets = support.clean_tickets(spark, sf_small)
    hours = tickets.select(
        "priority", (F.expr("timestampdiff(SECOND, created_ts, resolved_ts)") / 3600.0).alias("h")
    ).filter("h >= 0").collect()
    by_priority = {}
    for r in hours:
        by_priority.setdefault(r.priority, []).append(r.h)
    assert set(by_priority) == set(out)
    for priority, values in by_priority.items():
        values.sort()
        n = len(values)
        row = out[priority]
        assert row.resolved_tickets == n
        assert row.mean_hours == pytest.approx(sum(values) / n)
        for q, got in [(0.5, row.median_hours), (0.9, row.p90_hours)]:
            rank = sum(1 for v in values if v <= got) / n
            assert q - 0.01 <= rank <= q + 0.01 + 1.0 / n, (priority, q, rank)


def test_latest_versions_keep_one_row_per_claim(spark, odd_dir):
    from grainwise.plans.claims import latest_claim_versions
    from grainwise.sources.tables import table_scan

    claims = table_scan(spark, odd_dir, "claims")
    latest = latest_claim_versions(claims)
    assert latest.columns == claims.columns
    assert latest.count() == claims.select("claim_id").distinct().count()
    newest = claims.groupBy("claim_id").agg(F.max("received_at").alias("m"))
    joined = latest.join(newest, "claim_id")
    assert joined.filter(F.col("received_at") != F.col("m")).count() == 0


def test_bucketed_claims_join_patients_without_a_shuffle(spark, sf_small):
    from grainwise.plans.builds import claims_tables_build
    from grainwise.plans.claims import load_claims_catalog

    counts = {r.table_name: r.row_count for r in claims_tables_build(spark, sf_small, "claims_test_star", 4).collect()}
    assert counts["claims"] == spark.read.parquet(os.path.join(sf_small, "claims.parquet")).count()
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        catalog = claims_model(load_claims_catalog(spark, "claims_test_star"))
        df = catalog.query(["insurance_type"], ["total_billed", "claim_count", "unique_patients"])
        plan = _plan(df)
        join_part = plan[plan.index("SortMergeJoin"):]
        assert "Exchange" not in join_part and "Bucketed: true" in join_part
        direct = claims_model(load_claims(spark, sf_small)).query(
            ["insurance_type"], ["total_billed", "claim_count", "unique_patients"])
        assert _rows(df) == _rows(direct)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def test_positions_split_a_huge_group_of_identical_rows(spark):
    # One made-up ticket copied many times, beside a few others.
    rows = [("2024-01-01", 7)] * 3000 + [("2024-01-02", i) for i in range(20)]
    df = spark.createDataFrame(rows, "created_at string, ticket_id bigint").repartition(6)
    order = [F.col("created_at").desc_nulls_last(), F.col("ticket_id").asc_nulls_last()]
    out = with_position(df, order, num_partitions=6)
    per_part = out.groupBy(F.spark_partition_id()).count().collect()
    assert max(r["count"] for r in per_part) < 3000
    got = sorted((r.position, r.created_at, r.ticket_id) for r in out.collect())
    want = [(i + 1, "2024-01-02", i) for i in range(20)] + [
        (20 + i + 1, "2024-01-01", 7) for i in range(3000)]
    assert got == want


def test_denial_outliers_find_a_planted_provider(spark):
    import datetime as dt
    from decimal import Decimal

    from grainwise.plans.claims import ClaimsTables
    from grainwise.plans.claims_jobs import denial_outliers
    from grainwise.sources.schemas import DECLARED

    # Made-up claims: provider 1 denies 8 of 10, providers 2 and 3 deny 1 of 10,
    # provider 4 denies 5 of 5 but has too few claims, NULL providers are ignored.
    plan = {1: (10, 8), 2: (10, 1), 3: (10, 1), 4: (5, 5), None: (10, 10)}
    rows, key = [], 0
    for provider, (n, denied) in plan.items():
        for i in range(n):
            key += 1
            rows.append((key, 1, provider, 1, 1, dt.date(2024, 1, 1), "Denied" if i < denied else "Paid",
                         Decimal("10.00"), None, None, Decimal("0.00"), None, 0, False, None,
                         dt.date(2024, 1, 2), dt.datetime(2024, 1, 2), None))
    claims = spark.createDataFrame(rows, DECLARED["claims"])
    providers = spark.createDataFrame(
        [(1, "A", "Cardiology", None, "MD"), (2, "B", "Cardiology", None, "MD"),
         (3, "C", "Cardiology", None, "MD"), (4, "D", "Cardiology", None, "MD")],
        DECLARED["providers"])
    empty = {t: spark.createDataFrame([], DECLARED[t]) for t in ("patients", "procedures", "facilities")}
    tables = ClaimsTables(claims, empty["patients"], providers, empty["procedures"], empty["facilities"])
    out = denial_outliers(claims_model(tables), min_claims=10, factor=1.5).collect()
    assert [(r.provider_id, r.claim_count, r.denied_claims) for r in out] == [(1, 10, 8)]
    assert out[0].specialty_denial_rate == pytest.approx(15 / 35)
    assert out[0].rate_ratio == pytest.approx(0.8 / (15 / 35))


def test_time_handling_does_not_depend_on_the_session_time_zone(spark, sf_small):
    from grainwise.plans import expected_sql
    from grainwise.plans.claims_jobs import claims_arrival_lag

    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        compare(claims_arrival_lag(spark, sf_small), sf_small, expected_sql("claims_arrival_lag"))
        compare(support.clean_tickets(spark, sf_small), sf_small, expected_sql("clean_tickets"))
        compare(support.tickets_by_month(spark, sf_small), sf_small, expected_sql("tickets_by_month"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_running_stream_picks_up_new_files(spark, sf_small):
    import pyarrow.parquet as pq

    work = tempfile.mkdtemp(prefix="claims-live-")
    source = os.path.join(work, "claims")
    os.makedirs(source)
    state = os.path.join(work, "state")
    first, second = _copy_claims_in_parts(sf_small, source, 2)
    pq.write_table(first, os.path.join(source, "part-0.parquet"))
    query = run_monthly_stream(spark, source, state, once=False)
    try:
        query.processAllAvailable()
        partial_rows = read_monthly_totals(spark, state).agg(F.sum("claim_rows")).first()[0]
        assert partial_rows == first.num_rows
        pq.write_table(second, os.path.join(source, "part-1.parquet"))
        query.processAllAvailable()
        total = read_monthly_totals(spark, state).agg(F.sum("claim_rows")).first()[0]
        assert total == first.num_rows + second.num_rows
    finally:
        query.stop()
        shutil.rmtree(work)


def test_result_types(spark, sf_small):
    def types(df):
        return {f.name: f.dataType.simpleString() for f in df.schema}

    fact = types(sales_jobs.sales_fact_build(spark, sf_small))
    assert {fact[c] for c in ("revenue", "cost", "profit")} == {"decimal(18,2)"}
    assert fact["unit_price"] == "decimal(7,2)" and fact["discount_pct"] == "decimal(3,2)"
    claims = types(claims_jobs.claims_metrics(spark, sf_small))
    assert claims["claim_month"] == "date"
    for c in ("total_billed", "total_paid", "surgical_revenue"):
        assert claims[c] == "decimal(28,2)"
    for c in ("claim_count", "unique_patients", "denied_claims", "total_los_days"):
        assert claims[c] == "bigint"
    for c in ("avg_claim_value", "payment_rate", "denial_rate", "avg_length_of_stay"):
        assert claims[c] == "double"
    tickets = types(support.support_metrics(spark, sf_small))
    assert (tickets["ticket_count"], tickets["avg_csat"], tickets["open_tickets"]) == (
        "bigint", "double", "bigint")
    clean = types(support.clean_tickets(spark, sf_small))
    assert clean["created_ts"] == clean["resolved_ts"] == "timestamp_ntz"
    sales = types(sales_jobs.sales_metrics_full(spark, sf_small))
    assert (sales["total_revenue"], sales["total_quantity"], sales["profit_margin"]) == (
        "decimal(28,2)", "bigint", "double")


def test_run_rate_refuses_measures_that_do_not_scale(spark, sf_small):
    from grainwise.operators.periods import projection_metrics, reporting_period

    t = load_claims(spark, sf_small)
    m = claims_model(t)
    period = reporting_period(t.claims, "claim_date", anchor="2025-06-10")
    for name in ("claim_count", "payment_rate", "unique_patients"):
        with pytest.raises(ValueError, match="not additive"):
            projection_metrics(m, period, "claim_date", [], {name: ("a", "b")})
    row = projection_metrics(
        m, period, "claim_date", [], {"total_billed": ("mtd", "projected")}
    ).first()
    assert row.projected == pytest.approx(float(row.mtd) * 30 / 10)


def test_month_labels_are_not_shuffle_keys_when_the_month_is_grouped(spark, sf_small):
    m = claims_model(load_claims(spark, sf_small))
    both = m.query(["claim_month", "claim_year", "quarter_label"], ["total_billed"])
    alone = m.query(["claim_year", "quarter_label"], ["total_billed"])
    shuffle = [line for line in _plan(both).splitlines() if "Exchange hashpartitioning" in line]
    assert shuffle and all("quarter_label" not in line and "claim_year" not in line for line in shuffle)
    assert any("quarter_label" in line for line in _plan(alone).splitlines() if "hashpartitioning" in line)
    per_year = both.groupBy("claim_year", "quarter_label").agg(F.sum("total_billed").alias("t"))
    assert _rows(per_year) == _rows(alone.withColumnRenamed("total_billed", "t"))


def test_key_check_job_fails_on_a_repeated_patient_key(spark, sf_tiny):
    from grainwise.plans.claims_jobs import KEY_CHECKS, key_uniqueness_check
    from grainwise.sources.tables import table_scan, write_table

    base = tempfile.mkdtemp(prefix="keys-")
    try:
        for table, _, _ in KEY_CHECKS:
            df = table_scan(spark, sf_tiny, table)
            if table == "patients":
                df = df.unionByName(df.limit(1))  # one patient key now appears twice
            write_table(df, os.path.join(base, f"{table}.parquet"))
        with pytest.raises(ValueError, match="patients.patient_id"):
            key_uniqueness_check(spark, base)
        assert key_uniqueness_check(spark, sf_tiny).count() == len(KEY_CHECKS)
    finally:
        shutil.rmtree(base)


def test_the_long_metric_table_keeps_no_sums_per_claim(spark, sf_tiny):
    plan = claims_jobs.metric_table_long(spark, sf_tiny)._jdf.queryExecution().optimizedPlan().toString()
    keyed = [line for line in plan.splitlines() if "bit_or(" in line]
    assert keyed and not any("sum(" in line for line in keyed)


def test_date_roles_do_not_copy_rows_per_role(spark, sf_tiny):
    plan = claims_jobs.claims_by_date_role(spark, sf_tiny)._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate" not in plan and "Expand" not in plan
