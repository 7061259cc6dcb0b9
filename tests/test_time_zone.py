"""Results of date-handling jobs do not depend on the session time zone."""

import tempfile

import pytest

from casemetrics.plans import exports, merges, weekly
from casemetrics.streaming import jobs as streams

from compare import rows_of

QUERIES = [exports.late_cases, exports.weekly_case_trend, weekly.regional_cases,
           exports.export_quality_summary]


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_same_result_in_any_session_time_zone(spark, sf_small, query):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = rows_of(query(spark, sf_small).toPandas())
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        local = rows_of(query(spark, sf_small).toPandas())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == local


def test_late_windows_in_a_dst_zone(spark, sf_small):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = rows_of(streams.late_window_totals(spark.read.parquet(f"{sf_small}/case_rows.parquet")
                                                 .dropDuplicates(["source_file", "line_no"])).toPandas())
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        local = rows_of(streams.late_window_totals(spark.read.parquet(f"{sf_small}/case_rows.parquet")
                                                   .dropDuplicates(["source_file", "line_no"])).toPandas())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == local


STORED = [merges.case_history_merge, exports.export_overlap]


@pytest.mark.parametrize("query", STORED, ids=[q.__name__ for q in STORED])
def test_stored_jobs_in_any_session_time_zone(spark, sf_small, query):
    before = spark.conf.get("spark.sql.session.timeZone")
    results = []
    try:
        for zone in ("UTC", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            spark.conf.set("casemetrics.stateDir", tempfile.mkdtemp(prefix="run-", dir="/tmp"))
            results.append(rows_of(query(spark, sf_small).toPandas()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results[0] == results[1]
