"""Column rules on hand-built rows: eligibility edges, tiers, bands, flags, numbers, names, keys."""

from __future__ import annotations

import pytest

from refilens.functions import columns as C

from plans import plan_text

NAN = float("nan")

# current rate, offer, LTV -> eligible, tier, LTV band (open), spread band (open)
EDGE_CASES = [
    (5.0, 4.0, 80.0, True, "Hot Lead", "70-80%", "0.5-1.0%"),
    (5.5, 4.0, 80.01, False, "Immediate Action", ">80%", "1.0-1.5%"),
    (5.25, 4.0, 70.0, True, "Hot Lead", "60-70%", "1.0-1.5%"),
    (4.75, 4.0, 60.0, False, "Watchlist", "0-60%", "0.5-1.0%"),
    (4.5, 4.0, 60.0, False, "Ineligible", "0-60%", "0-0.5%"),
    (4.1, 3.1, 75.0, False, "Hot Lead", "70-80%", "0.5-1.0%"),
    (4.4, 3.15, 75.0, True, "Immediate Action", "70-80%", "1.0-1.5%"),
    (4.4, 2.9, 75.0, True, "Immediate Action", "70-80%", ">1.5%"),
    (3.0, 4.0, 105.0, False, "Ineligible", ">80%", "0-0.5%"),
    (NAN, 4.0, 75.0, False, "Ineligible", "70-80%", None),
]


def test_eligibility_tiers_and_bands(spark):
    df = spark.createDataFrame([r[:3] for r in EDGE_CASES], "cur double, offer double, ltv double")
    df = df.select(C.nan_to_null("cur").alias("cur"), "offer", "ltv")
    out = df.select(
        C.is_eligible("ltv", C.rate_spread("cur", "offer")).alias("ok"),
        C.marketing_category(C.rate_spread("cur", "offer")).alias("tier"),
        C.ltv_band("ltv", bounded=False).alias("lb"),
        C.spread_band(C.rate_spread("cur", "offer"), bounded=False).alias("sb"),
    ).collect()
    for row, case in zip(out, EDGE_CASES):
        assert (row.ok, row.tier, row.lb, row.sb) == case[3:], case


def test_bounded_bands_drop_out_of_range(spark):
    row = spark.createDataFrame([(105.0, -1.0)], "ltv double, s double").select(
        C.ltv_band("ltv", bounded=True).alias("lb"), C.spread_band("s", bounded=True).alias("sb")).first()
    assert row.lb is None and row.sb is None


def test_nan_would_pass_tier_test_without_cleaning(spark):
    row = spark.createDataFrame([(NAN,)], "s double").select(
        C.marketing_category("s").alias("raw"), C.marketing_category(C.nan_to_null("s")).alias("clean")).first()
    assert row.raw == "Immediate Action"
    assert row.clean == "Ineligible"


@pytest.mark.parametrize("text,expected", [
    ("TRUE", True), ("1", True), ("y", True), ("\tYes", True), (" true", True), ("false ", False),
    ("t", False), ("on", False), ("0", False), ("", False), (None, False), ("NaN", False), ("no", False),
])
def test_flags(spark, text, expected):
    assert spark.createDataFrame([(text,)], "f string").select(C.to_flag("f").alias("v")).first().v is expected


@pytest.mark.parametrize("text", ["abc", "", "NaN", "1d", None])
def test_unparseable_numbers_become_null(spark, text):
    assert spark.createDataFrame([(text,)], "x string").select(C.to_number("x").alias("v")).first().v is None


def test_name_split(spark):
    rows = spark.createDataFrame([("Ana de la Cruz",), ("Ana",), (None,)], "n string").select(
        *[c.alias(a) for c, a in zip(C.split_name("n"), ("first", "rest"))]).collect()
    assert [(r.first, r.rest) for r in rows] == [("Ana", "de la Cruz"), ("Ana", ""), (None, None)]


def test_full_name_null_when_either_part_missing(spark):
    rows = spark.createDataFrame([("A", "B"), ("A", None), (None, "B")], "f string, l string").select(
        C.full_name("f", "l").alias("n")).collect()
    assert [r.n for r in rows] == ["A B", None, None]


def test_round2_halves_to_even(spark):
    values = [1.125, 4.5 / 4, 2.675, 0.005, -1.125, 1.135, 211.665]
    rows = spark.createDataFrame([(v,) for v in values], "x double").select(C.round2("x").alias("r")).collect()
    assert rows[0].r == 1.12 and rows[1].r == 1.12
    # Python's round() on the scaled double is the same half-to-even rule.
    assert [r.r for r in rows] == [round(v * 100) / 100 for v in values]


def test_size_weight_clamps_and_keeps_null(spark):
    rows = spark.createDataFrame([(30.0,), (300.0,), (3000.0,), (None,)], "s double").select(
        C.size_weight("s").alias("w")).collect()
    assert [r.w for r in rows] == [4.0, 10.0, 20.0, None]


def test_match_keys(spark):
    rows = spark.createDataFrame(
        [(" A@X.EXAMPLE ", "(555) 123-4567"), ("a@x.example", "+1 555 123 4567"), ("  ", "n/a"), (None, None)],
        "e string, p string").select(C.email_key("e").alias("ek"), C.phone_key("p").alias("pk")).collect()
    assert rows[0].ek == rows[1].ek == "a@x.example"
    assert rows[0].pk == rows[1].pk == "5551234567"
    assert rows[2].ek is None and rows[2].pk is None
    assert rows[3].ek is None and rows[3].pk is None


def test_ltv_from_balance_guards_zero(spark):
    rows = spark.createDataFrame([(50.0, 200.0), (50.0, 0.0), (None, 1.0)], "b double, v double").select(
        C.ltv_from_balance("b", "v").alias("x")).collect()
    assert [r.x for r in rows] == [25.0, None, None]


def test_utc_date_ignores_session_zone(spark):
    import datetime as dt
    ts = dt.datetime(2026, 1, 1, 23, 30, tzinfo=dt.timezone.utc)
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        day = spark.createDataFrame([(ts,)], "t timestamp").select(C.utc_date("t").alias("d")).first().d
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert day == dt.date(2026, 1, 1)


def test_sha256_hex(spark):
    import hashlib
    v = spark.createDataFrame([("a@x.example",)], "e string").select(C.sha256_hex("e").alias("h")).first().h
    assert v == hashlib.sha256(b"a@x.example").hexdigest()


def test_no_python_udf_in_column_rules(spark):
    df = spark.createDataFrame([(5.0, 4.0, 70.0, "true")], "c double, o double, l double, f string")
    plan = plan_text(df.select(C.marketing_category(C.rate_spread("c", "o")), C.to_flag("f"), C.ltv_band("l")))
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
