"""Hand-derived examples for the operators and column helpers."""

import datetime as dt
import math

from pyspark.sql import functions as F

from casemetrics.config import QueueView
from casemetrics.functions import numeric_cell, parse_export_ts, rate, round_display, round_half_even, ustrip
from casemetrics.operators.dedup import keep_first
from casemetrics.operators.enrich import enrich
from casemetrics.operators.rates import rate_table
from casemetrics.plans import weekly

A = "Missing Inbound - Region A"
B = "Missing Inbound - Region B"


def _one(spark, col, value, typ="string"):
    return spark.createDataFrame([(value,)], f"v {typ}").select(col.alias("r")).first()[0]


def test_trim_removes_unicode_padding(spark):
    # made up for the test: tab, no-break and ideographic spaces around a login
    assert _one(spark, ustrip("v"), "\t ann　 ") == "ann"
    assert _one(spark, ustrip("v"), "a b") == "a b"


def test_date_layouts(spark):
    cases = {
        "2026-10-03 05:09:48": dt.datetime(2026, 10, 3, 5, 9, 48),
        "2026-10-03T05:09:48": dt.datetime(2026, 10, 3, 5, 9, 48),
        " 2026-10-03 ": dt.datetime(2026, 10, 3),
        "10/3/2026": dt.datetime(2026, 10, 3),
        "10/3/2026 5:09:48 PM": dt.datetime(2026, 10, 3, 17, 9, 48),
        "10/3/2026 12:09:48 AM": dt.datetime(2026, 10, 3, 0, 9, 48),
        "31/31/2026": None, "TBD": None, "n/a": None, "": None, "2/30/2026": None,
        "10/3/2026 13:00:00 PM": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    got = dict(df.select("v", parse_export_ts("v")).collect())
    assert got == cases


def test_numeric_cells(spark):
    cells = {"3": 3.0, "-0.25": -0.25, ".5": 0.5, " 9.9 ": 9.9, "x": None, "NaN": None, "#VALUE!": None,
             "": None, "pending": None, "1d": None, "Infinity": None}
    df = spark.createDataFrame([(k,) for k in cells], "v string")
    assert dict(df.select("v", numeric_cell("v")).collect()) == cells


def test_rates_and_rounding(spark):
    df = spark.createDataFrame([(3, 2), (0, 0), (1, 0), (1, 3)], "n long, d long")
    got = [r[0] for r in df.select(round_half_even(rate(F.col("n"), F.col("d")))).collect()]
    assert got[0] == 1.5 and got[1] == 0.0 and math.isinf(got[2]) and got[3] == 0.3333
    # half-even on the scaled value: 0.12345 * 1e4 is exactly 1234.5
    assert _one(spark, round_half_even(F.col("v")), 0.12345, "double") == 0.1234
    assert _one(spark, round_display(F.col("v")), 2.675, "double") == 2.67


def test_keep_first_keeps_null_category_and_null_keys(spark):
    rows = [("C1", None, "x", "f", 3), ("C1", None, "y", "f", 2), ("C1", "ann", None, "f", 1), ("C1", "ann", "z", "f", 4)]
    df = spark.createDataFrame(rows, "case_id string, associate string, category string, source_file string, line_no long")
    got = {(r[0], r[1]): r[2] for r in keep_first(df, ["case_id", "associate"], values=["category"]).collect()}
    assert got == {("C1", None): "y", ("C1", "ann"): None}


# made up for the test: people, supervisors and cases of a small worked example
RES = [
    ("C1", "ann", "m1", A, "f", 2),
    ("C1", "ann", "m2", B, "f", 3),
    ("C2", "bob", "m1", None, "f", 4),
    ("C3", "bob", None, A, "f", 5),
    ("C9", "cy", "m2", B, "f", 6),
]
CASES = [
    ("C1", "ann", "m1", B, "Invalid Andon", "resolver_01", "S1", "2021-01-01", "f", 2),
    ("C2", "bob", "m1", A, "invalid andon", "resolver_02", "S2", "2021-01-01", "f", 3),
    ("C9", "CY", "m3", "Other", "Knowledge", "resolver_01", "S3", "2021-01-01", "f", 4),
    ("C4", "ann", "m1", A, "Knowledge", "outsider", "S4", "2021-01-01", "f", 5),
]
RES_SCHEMA = "case_id string, associate string, supervisor string, category string, source_file string, line_no long"
CASE_SCHEMA = ("case_id string, requester string, requester_supervisor string, requester_skill string, gap string, "
               "resolver string, site string, case_date string, source_file string, line_no long")


def test_enrichment_rules(spark):
    res = spark.createDataFrame(RES, RES_SCHEMA)
    cases = spark.createDataFrame(CASES, CASE_SCHEMA)
    exact = {r["case_id"]: r["enriched_category"] for r in enrich(cases, res).collect()}
    loose = {r["case_id"]: r["enriched_category"] for r in enrich(cases, res, ignore_case=True).collect()}
    assert exact == {"C1": A, "C2": A, "C9": "Other", "C4": A}
    assert loose == {"C1": A, "C2": None, "C9": B, "C4": A}


def test_category_and_manager_rates(spark):
    res = spark.createDataFrame(RES, RES_SCHEMA)
    cases = spark.createDataFrame(CASES, CASE_SCHEMA)
    e = enrich(cases, res)
    invalid = F.coalesce(F.trim("gap") == "Invalid Andon", F.lit(False))
    cats = {r[0]: tuple(r[1:]) for r in rate_table(res, F.col("category"), e, F.col("enriched_category"), invalid,
                                                   "category").collect()}
    assert cats[A] == (2, 3, 1, 1.5, 0.3333)
    assert cats[B] == (2, 0, 0, 0.0, 0.0)
    assert cats["Other"][:3] == (0, 1, 0) and math.isinf(cats["Other"][3])
    mgrs = {r[0]: tuple(r[1:4]) for r in rate_table(res, F.col("supervisor"), cases, F.col("requester_supervisor"),
                                                    invalid, "manager").collect()}
    assert mgrs == {"m1": (2, 3, 1), "m2": (2, 0, 0), "m3": (0, 1, 0)}


def test_scorecard_week_counts_and_site(spark):
    res = spark.createDataFrame(RES, RES_SCHEMA).withColumns(
        {"resolved_at": F.lit(None).cast("string"), "resolution_code": F.lit(None).cast("string")})
    cases = spark.createDataFrame(CASES, CASE_SCHEMA).withColumns(
        {"question": F.lit("q"), "advisor_comments": F.lit(None).cast("string")})
    week = weekly.previous_week(dt.date(2021, 1, 4))
    assert week == 53
    card = {r["associate"]: r for r in weekly.scorecard(cases, res, F.lit(week)).collect()}
    assert set(card) == {"ann", "cy"}
    assert (card["ann"]["case_count"], card["ann"]["resolve_count"], card["ann"]["manager"],
            card["ann"]["invalid_case_count"], card["ann"]["site"]) == (1, 2, "m1", 1, "S1")
    assert (card["cy"]["case_count"], card["cy"]["resolve_count"], card["cy"]["site"]) == (0, 1, "S3")


QUEUE_VIEWS = (QueueView("All", "S"),)
