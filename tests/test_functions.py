"""Column functions on rows built here: masks, text cleanup, formats, dates
and the stand-in key rules."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from grainwise.functions.assign import bill_amount, billing_base, cyclic_assign, cyclic_value
from grainwise.functions.assign import divisibility_rules, key_mod, key_rate, keyed_date
from grainwise.functions.assign import keyed_identifier, piecewise_date, stay_days
from grainwise.functions.assign import weighted_assign
from grainwise.functions.dates import age_band, age_years, calendar_dim, fiscal_calendar_dim
from grainwise.functions.dates import fiscal_quarter, fiscal_year, quarter_label
from grainwise.functions.dates import year_quarter_label
from grainwise.functions.formats import display_text, percent_text_exact
from grainwise.functions.masks import mask_birth_date, mask_identifier, mask_name
from grainwise.functions.text import fold_priority, parse_iso_timestamp, parse_ticket_timestamp
from grainwise.operators.masking import PATIENT_MASKS


def _one(spark, value, ddl, expr):
    return spark.createDataFrame([(value,)], f"v {ddl}").select(expr.alias("out")).first().out


def test_name_mask(spark):
    # Names are made up for the test.
    cases = {
        "Maria Garcia 1": "M**** Garcia",
        " Avery Ashdown": " **** Avery",
        "Ana María López": "A**** María",
        "Jo  Smith": "J**** ",
        "Single": None,
        None: None,
        "Émile Zola": "É**** Zola",
    }
    for name, want in cases.items():
        assert _one(spark, name, "string", mask_name("v")) == want, name


def test_identifier_and_birth_date_masks(spark):
    # Identifiers are made up for the test.
    for ssn, want in {"207-33-2031": "***-**-2031", "207332031": "***-**-2031",
                      "207 33 2031": "***-**-2031", None: None}.items():
        assert _one(spark, ssn, "string", mask_identifier("v")) == want
    assert _one(spark, dt.date(1931, 2, 2), "date", mask_birth_date("v")) == dt.date(1931, 1, 1)
    assert _one(spark, None, "date", mask_birth_date("v")) is None


def test_mask_policy_exempts_only_its_group(spark):
    # A made-up patient row.
    df = spark.createDataFrame(
        [(1, "Maria Garcia", "207-33-2031", dt.date(1931, 2, 2), "F")],
        "patient_id bigint, patient_name string, ssn string, dob date, gender string",
    )
    masked = PATIENT_MASKS.apply(df, ["analysts"]).first()
    assert (masked.patient_name, masked.ssn, masked.dob, masked.gender) == (
        "M**** Garcia", "***-**-2031", dt.date(1931, 1, 1), "F")
    assert PATIENT_MASKS.apply(df, ["admins"]).first() == df.first()
    assert PATIENT_MASKS.apply(df).first().ssn == "***-**-2031"


def test_age_bands_and_masked_birth_dates(spark):
    df = spark.createDataFrame(
        [(dt.date(2006, 12, 1), dt.date(2024, 6, 1)), (None, dt.date(2024, 6, 1))],
        "dob date, claim_date date",
    )
    real = df.select(age_years("claim_date", "dob").alias("a")).select(
        "a", age_band("a").alias("band")).collect()
    assert (real[0].a, real[0].band) == (17, "Pediatric (<18)")
    assert (real[1].a, real[1].band) == (None, "Senior (65+)")
    masked = df.select(age_band(age_years("claim_date", mask_birth_date("dob"))).alias("b")).first()
    assert masked.b == "Young Adult (18-39)"


def test_fiscal_boundary_and_labels(spark):
    df = spark.createDataFrame([(dt.date(2023, 9, 30),), (dt.date(2023, 10, 1),)], "d date")
    rows = df.select(fiscal_year("d"), fiscal_quarter("d"), quarter_label("d"),
                     year_quarter_label("d")).collect()
    assert tuple(rows[0]) == ("FY2023", "FQ4", "Q3 2023", "2023 Q3")
    assert tuple(rows[1]) == ("FY2024", "FQ1", "Q4 2023", "2023 Q4")


def test_calendars(spark):
    cal = calendar_dim(spark, "2023-01-01", "2025-12-31")
    assert cal.count() == 1096 and len(cal.columns) == 15
    first = cal.orderBy("date_key").first()
    assert (first.day_name, first.day_of_week, first.is_weekend, first.month_year) == (
        "Sunday", 1, True, "Jan 2023")
    fiscal = fiscal_calendar_dim(spark, "2022-01-01", "2025-12-31")
    assert fiscal.count() == 1461
    assert fiscal.columns[-3:] == ["fiscal_year", "fiscal_quarter", "is_weekend"]


def test_priority_folding(spark):
    cases = {"HIGH": "High", " High": "High", "high": "High", "med": "Med", "Medium ": "Medium",
             "in progress": "In progress", None: None}
    for raw, want in cases.items():
        assert _one(spark, raw, "string", fold_priority("v")) == want


def test_ticket_timestamps(spark):
    ts = dt.datetime
    ticket = {
        "2024-03-05 10:11:12": ts(2024, 3, 5, 10, 11, 12),
        "2024-03-05T10:11:12Z": ts(2024, 3, 5, 10, 11, 12),
        "2024-03-05T10:11:12": ts(2024, 3, 5, 10, 11, 12),
        "03/05/2024 10:11": ts(2024, 3, 5, 10, 11),
        "2024-03-05": ts(2024, 3, 5),
        " 2024-03-05 ": ts(2024, 3, 5),
        "2024-02-30": None,
        "0000-00-00 00:00:00": None,
        "N/A": None,
        "": None,
        "tbd": None,
        None: None,
    }
    for raw, want in ticket.items():
        assert _one(spark, raw, "string", parse_ticket_timestamp("v")) == want, raw
    assert _one(spark, "03/05/2024 10:11", "string", parse_iso_timestamp("v")) is None
    assert _one(spark, "2024-03-05T10:11:12Z", "string", parse_iso_timestamp("v")) == ts(
        2024, 3, 5, 10, 11, 12)


def test_display_text(spark):
    cases = [
        (1234567.5, "$2c", "$1.23M"),
        (999.994, "$2c", "$999.99"),
        (-2500.0, "$2c", "-$2.50K"),
        (1234567.5, "$2", "$1,234,567.50"),
        (15320.0, "n0c", "15K"),
        (0.8225, "%1", "82.3%"),
        (None, "%1", None),
    ]
    for value, spec, want in cases:
        assert _one(spark, value, "double", display_text(F.col("v"), spec)) == want, (value, spec)
    df = spark.createDataFrame([(Decimal("82.25"), Decimal("100.00"))], "a decimal(28,2), b decimal(28,2)")
    assert df.select(percent_text_exact(F.col("a"), F.col("b"))).first()[0] == "82.3%"


def test_weighted_statuses_over_first_hundred_keys(spark):
    cutoffs = [(70, "Paid"), (82, "Denied"), (92, "Pending"), (97, "Under Review")]
    df = spark.range(1, 101).select(weighted_assign("id", 7, 100, cutoffs, "Appealed").alias("s"))
    counts = {r.s: r["count"] for r in df.groupBy("s").count().collect()}
    assert counts == {"Paid": 70, "Denied": 12, "Pending": 10, "Under Review": 5, "Appealed": 3}


def test_divisibility_rules(spark):
    df = spark.createDataFrame([(200,), (40,), (35,), (1,)], "k bigint")
    status = divisibility_rules("k", [(25, "Cancelled"), (15, "Pending"), (40, "Refunded")], "Completed")
    qty = divisibility_rules("k", [(7, 5), (5, 3), (3, 2)], 1)
    assert [tuple(r) for r in df.select(status, qty).collect()] == [
        ("Cancelled", 3), ("Refunded", 3), ("Completed", 5), ("Completed", 1)]


def test_keyed_attributes_of_key_one(spark):
    row = spark.range(1, 2).select(
        keyed_identifier("id"), keyed_date("id", "1930-01-01", 397, 28000),
        keyed_date("id", "2020-01-01", 53, 1400), cyclic_assign("id", 15),
        cyclic_value("id", ["a", "b", "c"]),
    ).first()
    assert tuple(row) == ("207-33-2031", dt.date(1931, 2, 2), dt.date(2020, 2, 23), 2, "b")


def test_key_arithmetic_never_overflows_or_goes_negative(spark):
    df = spark.createDataFrame([(9_000_000_000_000_000_000,), (-7,)], "k bigint")
    vals = [r[0] for r in df.select(key_mod("k", 397, 28000)).collect()]
    assert all(0 <= v < 28000 for v in vals)


def test_billing_and_settlement_examples(spark):
    df = spark.createDataFrame(
        [(1, False, "Office Visit"), (6, True, "General Surgery"), (10, False, "Office Visit")],
        "k bigint, surgical boolean, category string",
    )
    base = billing_base("k")
    billed = bill_amount(base, F.col("surgical"), F.col("category"))
    out = df.select("k", billed.alias("billed"),
                    stay_days("k", F.col("surgical"), F.col("category")).alias("stay")).collect()
    assert [(r.k, r.billed, r.stay) for r in out] == [
        (1, Decimal("235.50"), 0), (6, Decimal("9504.00"), 7), (10, Decimal("1005.00"), 0)]
    rates = spark.createDataFrame([(1, Decimal("235.50"))], "k bigint, billed decimal(18,2)")
    allowed_raw = F.col("billed") * key_rate("k", 60, 17, 30)
    r = rates.select(
        F.round(allowed_raw, 2).alias("allowed"),
        F.round(allowed_raw * key_rate("k", 75, 23, 25), 2).alias("paid"),
        F.round(F.col("billed") * key_rate("k", 5, 11, 15), 2).alias("patient"),
    ).first()
    assert (r.allowed, r.paid, r.patient) == (Decimal("181.34"), Decimal("177.71"), Decimal("37.68"))


def test_piecewise_order_dates(spark):
    segments = [(100, 0, 3.5, 0), (250, 365, 2.3, 100), (None, 730, 2.0, 250)]
    df = spark.createDataFrame([(7,), (100,), (101,), (400,)], "k bigint")
    got = [r[0] for r in df.select(piecewise_date("k", "2023-01-01", segments)).collect()]
    assert got == [dt.date(2023, 1, 25), dt.date(2023, 12, 17), dt.date(2024, 1, 3),
                   dt.date(2025, 10, 27)]


def test_sql_mask_functions_match_the_column_masks(spark):
    from grainwise.operators.masking import mask_function_sql

    for ddl in mask_function_sql().values():
        spark.sql(ddl)
    # Made-up people for the test.
    df = spark.createDataFrame(
        [(" Avery Ashdown", "207 33 2031", dt.date(2006, 12, 1)), ("Single", None, None)],
        "name string, ssn string, dob date",
    )
    df.createOrReplaceTempView("people_for_masks")
    masked = spark.sql(
        "SELECT mask_name(name, false) n, mask_identifier(ssn, false) s, mask_birth_date(dob, false) d, "
        "mask_name(name, true) raw FROM people_for_masks"
    ).collect()
    expected = df.select(mask_name("name"), mask_identifier("ssn"), mask_birth_date("dob"), "name").collect()
    assert [tuple(r) for r in masked] == [tuple(r) for r in expected]


def test_keyed_names_cycle_through_both_lists(spark):
    from grainwise.functions.assign import keyed_name

    # Made-up name lists for the test.
    names = [r[0] for r in spark.range(0, 4).select(keyed_name("id", ["Ada", "Bo"], ["Cruz", "Diaz", "Eng"])).collect()]
    assert names == ["Ada Cruz 0", "Bo Diaz 1", "Ada Eng 2", "Bo Cruz 3"]
