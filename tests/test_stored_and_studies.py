"""Stored versions, loads, and studies against hand-worked or brute-force results on made-up rows."""

from __future__ import annotations

import datetime as dt
import itertools
import os
import shutil
import subprocess
import sys

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from grainwise.operators import similar_sets as similar_sets_module
from grainwise.operators.changes import changed_parts, compare_rows, part_checks
from grainwise.operators.disclosure import release_levels
from grainwise.operators.similar_sets import similar_sets
from grainwise.operators.survival import kaplan_meier
from grainwise.plans import claims_followup, claims_loads, claims_studies
from grainwise.session import checkpoint_dir
from grainwise.sources.stored import old_versions, publish_stored, read_stored
from grainwise.streaming.resubmissions import read_resubmission_waits, run_resubmission_stream


def test_a_refresh_that_fails_leaves_the_version_before(spark):
    assert read_stored(spark, "/made/up", "numbers") is None
    publish_stored(spark, "/made/up", "numbers", {"numbers": spark.range(3), "more": spark.range(1)})
    broken = spark.range(5).select(F.raise_error(F.lit("stopped")).cast("bigint").alias("id"))
    with pytest.raises(Exception, match="stopped"):
        publish_stored(spark, "/made/up", "numbers", {"numbers": spark.range(5), "more": broken})
    assert read_stored(spark, "/made/up", "numbers").count() == 3
    assert old_versions(spark, "/made/up", "numbers") == []
    grown = read_stored(spark, "/made/up", "numbers").union(spark.range(7, 9))
    publish_stored(spark, "/made/up", "numbers", {"numbers": grown, "more": spark.range(2)})
    assert read_stored(spark, "/made/up", "numbers").count() == 5
    assert read_stored(spark, "/made/up", "numbers", "more").count() == 2
    assert len(old_versions(spark, "/made/up", "numbers")) == 1


def test_another_session_reads_the_current_version_by_name(spark):
    publish_stored(spark, "/made/up", "shared", {"shared": spark.range(4)})
    program = (
        "from grainwise.session import build_session\n"
        "from grainwise.sources.stored import read_stored\n"
        f"conf = {{'spark.checkpoint.dir': {checkpoint_dir(spark)!r}}}\n"
        "spark = build_session(master='local[1]', extra_conf=conf)\n"
        "print('rows:', read_stored(spark, '/made/up', 'shared').count())\n"
    )
    found = subprocess.run([sys.executable, "-c", program], capture_output=True, text=True, timeout=300)
    assert "rows: 4" in found.stdout, found.stderr[-2000:]


def test_claims_current_and_quarantine_are_stored(spark, sf_tiny):
    counts = {r["outcome"]: r["row_count"] for r in claims_followup.claims_current_build(spark, sf_tiny).collect()}
    current = read_stored(spark, sf_tiny, "claims_current")
    assert current.count() == current.select("claim_id").distinct().count() == counts["current"]
    held = read_stored(spark, sf_tiny, "claims_current", "claims_quarantine")
    assert held.count() == counts.get("unmatched", 0) + counts.get("conflict", 0)


def test_only_parts_that_differ_are_opened(spark):
    old = [(i, i % 7, "x" if i % 3 else None, float(i)) for i in range(70)]
    new = [row for row in old if row[0] != 9] + [(100, 4, None, None)]
    new[5] = (5, 5, None, 5.0)
    tables = [spark.createDataFrame(rows, "id int, part int, a string, b double") for rows in (old, new)]
    parts = changed_parts(*[part_checks(t, "part", ["id", "a", "b"]) for t in tables], "part")
    assert sorted(parts) == [2, 4, 5]
    found = compare_rows(*tables, "id", ["a", "b"]).select("id", "change")
    assert sorted(map(tuple, found.collect())) == [(5, "changed"), (9, "removed"), (100, "added")]


def test_swapped_closes_swap_the_changes(spark, sf_tiny):
    closes = dt.date(2024, 12, 31), dt.date(2025, 6, 30)
    there = claims_loads.claims_close_compare(spark, sf_tiny, *closes).collect()
    back = claims_loads.claims_close_compare(spark, sf_tiny, *reversed(closes)).collect()
    swap = {"added": "removed", "removed": "added", "changed": "changed"}
    assert {(r.claim_id, r.change, r.paid_change) for r in there} == {
        (r.claim_id, swap[r.change], -r.paid_change) for r in back
    }
    assert len(there) == len(back) > 0


def test_loads_in_steps_equal_one_load_and_repeat_without_effect(spark, sf_tiny, tmp_path):
    # Loads are kept per source folder, so these have folders of their own.
    source, copy = str(tmp_path / "steps"), str(tmp_path / "tables")
    shutil.copytree(sf_tiny, source)
    shutil.copytree(sf_tiny, copy)
    steps = [dt.date(2023, 6, 30), dt.date(2025, 1, 31), dt.date(2026, 12, 31)]
    log = claims_loads.claims_incremental_load(spark, source, steps).orderBy("load_date").collect()
    versions = len(old_versions(spark, source, "claims_loaded"))
    assert claims_loads.claims_incremental_load(spark, source, steps).orderBy("load_date").collect() == log
    assert len(old_versions(spark, source, "claims_loaded")) == versions
    claims_loads.claims_incremental_load(spark, copy, steps[-1:])
    stepwise, once = (read_stored(spark, d, "claims_loaded") for d in (source, copy))
    assert stepwise.exceptAll(once).isEmpty() and once.exceptAll(stepwise).isEmpty()
    assert log[-1].current_claims == once.count() > log[0].current_claims
    with pytest.raises(ValueError, match="before the last load"):
        claims_loads.claims_incremental_load(spark, source, [dt.date(2024, 1, 1)])


def test_a_load_does_not_shuffle_the_stored_claims(spark, sf_tiny, tmp_path, monkeypatch):
    source = str(tmp_path / "tables")
    shutil.copytree(sf_tiny, source)
    claims_loads.claims_incremental_load(spark, source, [dt.date(2025, 6, 30)])
    plans = []

    def publish(spark, base_dir, name, tables):
        plans.append(tables["claims_loaded"]._jdf.queryExecution().executedPlan().toString())

    monkeypatch.setattr(claims_loads, "publish_stored", publish)
    claims_loads.load_claims_until(spark, source, dt.date(2026, 12, 31))
    assert "BroadcastHashJoin" in plans[0] and "Exchange hashpartitioning" not in plans[0]


def test_patient_reach_is_within_three_percent_and_rolls_up_from_the_summary(spark, sf_small):
    found = claims_studies.patient_reach_rollup(spark, sf_small).collect()
    con = duckdb.connect()
    for name in ("claims", "facilities"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{sf_small}/{name}.parquet'")
    exact = con.execute(
        "SELECT grouping(region, year(claim_date)), region, year(claim_date), count(DISTINCT patient_id), "
        "sum(billed_amount) FROM claims LEFT JOIN facilities USING (facility_id) "
        "GROUP BY GROUPING SETS ((region, year(claim_date)), (region), (year(claim_date)), ())"
    ).fetchall()
    levels = ["region_year", "region", "year", "total"]
    want = {(levels[g], region, year): (n, billed) for g, region, year, n, billed in exact}
    assert len(found) == len(want)
    for level, region, year, patients, billed in found:
        n, total = want[level, region, year]
        assert abs(patients - n) <= 0.03 * n and billed == total
    summary = read_stored(spark, sf_small, "patient_reach")
    assert summary.columns == ["claim_month", "facility_region", "patients", "total_billed"]


def test_released_groups_cover_enough_persons(spark):
    rows = [(p % 9, "a" if p % 2 else None, str(p % 3), "all") for p in range(60) for _ in range(1 + p % 2)]
    rows = [(p, *row[1:]) for p, row in enumerate(rows)] + [(0, "b", "9", "all"), (1, "b", "9", "rare")]
    table = spark.createDataFrame(rows, "person int, fine string, place string, year string")
    levels = [["fine", "place", "year"], ["place", "year"], ["year"]]
    found = {tuple(r)[:3]: r.level for r in release_levels(table, "person", levels, 12).collect()}
    # Columns come in the order fine, place, year.
    rest, want = {(p, f, pl, y) for p, f, pl, y in rows}, {}
    for level, size in enumerate((3, 2, 1), 1):
        groups = {}
        for person, *shown in rest:
            groups.setdefault(tuple(shown[3 - size :]), set()).add(person)
        done = {r for r in rest if len(groups[r[4 - size :]]) >= 12}
        want |= {r[1:]: level for r in done}
        rest -= done
    assert found == want and set(want.values()) > {1}


def test_episodes_join_chains_and_nested_stays(spark, tmp_path):
    day = dt.date(2025, 1, 1)
    stays = [(1, 0, 5), (1, 6, 7), (1, 2, 3), (1, 9, 9), (1, 20, 30), (1, 21, 22), (1, 31, 31), (2, 0, 1)]
    rows = [(i, p, i % 3, day + dt.timedelta(a), day + dt.timedelta(b), 1, 10) for i, (p, a, b) in enumerate(stays)]
    rows += [rows[0], (50, 1, 5, day + dt.timedelta(8), None, 0, 99), (51, 1, 5, day + dt.timedelta(25), None, None, 7)]
    schema = (
        "claim_id bigint, patient_id bigint, facility_id int, claim_date date, discharge_date date, "
        "length_of_stay_days int, billed_amount int"
    )
    table = spark.createDataFrame(rows, schema).withColumn("billed_amount", F.col("billed_amount").cast("decimal(18,2)"))
    table.write.parquet(str(tmp_path / "claims.parquet"))
    found = claims_studies.care_episodes(spark, str(tmp_path)).orderBy("patient_id", "episode_start").collect()
    got = [
        (r.patient_id, (r.episode_start - day).days, (r.episode_end - day).days, r.episode_days,
         r.stay_claims, r.facilities, int(r.total_billed))
        for r in found
    ]
    assert got == [(1, 0, 7, 8, 3, 3, 30), (1, 9, 9, 1, 1, 1, 10), (1, 20, 31, 12, 3, 3, 37), (2, 0, 1, 2, 1, 1, 10)]


def test_kaplan_meier_by_hand(spark):
    units = [("a", 1, True), ("a", 2, False), ("a", 3, True), ("a", 3, True), ("a", 5, False), (None, 4, True)]
    found = kaplan_meier(spark.createDataFrame(units, "g string, t int, e boolean"), "g", "t", "e")
    got = {(r.g, r.t): (r.waiting, r.events, round(r.share, 9)) for r in found.collect()}
    assert got == {("a", 1): (6 - 1, 1, 0.2), ("a", 3): (3, 2, round(1 - 0.8 / 3, 9)), (None, 4): (1, 1, 1.0)}


def spread_of(values, starts, penalty):
    ends = [*starts[1:], len(values)]
    parts = [values[a:b] for a, b in zip(starts, ends)]
    return sum(((p - p.mean()) ** 2).sum() for p in parts) + penalty * (len(starts) - 1)


def test_similar_sets_equal_all_pairs(spark):
    pick = np.random.default_rng(6)
    base = [set(pick.choice(40, pick.integers(1, 14), replace=False).tolist()) for _ in range(25)]
    sets = list({frozenset(s ^ set(pick.choice(40, pick.integers(0, 3)).tolist())) for s in base * 8} - {frozenset()})
    rows = spark.createDataFrame([(i, [f"w{x}" for x in s]) for i, s in enumerate(sets)], "id int, words array<string>")
    got = {tuple(sorted(r)) for r in similar_sets(rows, "id", "words", 80).collect()}
    pairs = itertools.combinations(range(len(sets)), 2)
    assert got == {(i, j) for i, j in pairs if 5 * len(sets[i] & sets[j]) >= 4 * len(sets[i] | sets[j])} != set()


def test_totals_of_similar_sets_equal_all_pairs_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(similar_sets_module, "BLOCK", 7)
    monkeypatch.setattr(similar_sets_module, "CELLS", 120)
    pick = np.random.default_rng(8)
    sets = list({frozenset(pick.choice(30, pick.integers(20, 31), replace=False).tolist()) for _ in range(120)})
    rows = [(i, [f"w{x}" for x in s], i % 5 + 1) for i, s in enumerate(sets)]
    table = spark.createDataFrame(rows, "id bigint, words array<string>, n int")
    near = {
        i: [j for j, t in enumerate(sets) if i != j and 5 * len(s & t) >= 4 * len(s | t)]
        for i, s in enumerate(sets)
    }
    got = {r.key: (r.more, r.other) for r in similar_sets(table, "id", "words", 80, weight="n").collect()}
    assert got == {i: (sum(j % 5 + 1 for j in js), min(js)) for i, js in near.items() if js} != {}
    pairs = [tuple(sorted(r)) for r in similar_sets(table, "id", "words", 80).collect()]
    assert sorted(pairs) == sorted((i, j) for i, js in near.items() for j in js if i < j)


def test_resubmissions_after_a_restart_with_late_rows(spark, tmp_path):
    start, hour = dt.datetime(2025, 1, 1, tzinfo=dt.UTC), dt.timedelta(hours=1)
    rows = [(i, 1, start + 24 * i * hour, "Denied") for i in range(300)]
    rows += [(i, 2, start + (24 * i + 24 * i % 5000) * hour, "Denied" if i % 9 == 0 else "Paid") for i in range(0, 300, 2)]
    rows += [(999, 1, start, "Denied"), (999, 2, start + 180 * 24 * hour, "Paid")]
    rows += [(998, 1, start, "Denied"), (998, 2, start + 180 * 24 * hour + dt.timedelta(microseconds=1), "Paid")]
    # Some rows arrive six days late.
    rows.sort(key=lambda r: r[2] + (144 * hour if r[0] % 5 == 0 else 0 * hour))
    source, state = tmp_path / "claim_submissions.parquet", str(tmp_path / "state")
    schema = "claim_id bigint, submission_seq bigint, submitted_at timestamp, submission_status string"
    source.mkdir()
    third = len(rows) // 3 + 1
    for part in range(3):
        piece = spark.createDataFrame(rows[part * third : (part + 1) * third], schema).coalesce(1)
        piece.write.parquet(str(tmp_path / f"part{part}"))
        (written,) = (f for f in os.listdir(tmp_path / f"part{part}") if f.endswith(".parquet"))
        shutil.copy(tmp_path / f"part{part}" / written, source / f"{part}.parquet")
        run_resubmission_stream(spark, str(source), state, max_files_per_batch=1)
    run_resubmission_stream(spark, str(source), state)
    by_key = {(claim, seq): (at, status) for claim, seq, at, status in rows}
    want = {}
    for (claim, seq), (at, status) in by_key.items():
        if status == "Denied":
            later, next_status = by_key.get((claim, seq + 1), (None, None))
            hours = later and (later - at) / hour
            want[claim, seq] = (next_status, hours) if later and 0 <= hours <= 4320 else (None, None)
    found = read_resubmission_waits(spark, state).collect()
    assert len(found) == len(want)
    assert {(r.claim_id, r.submission_seq): (r.next_status, r.wait_hours) for r in found} == want
    assert want[999, 1] == ("Paid", 4320.0) and want[998, 1] == (None, None)
