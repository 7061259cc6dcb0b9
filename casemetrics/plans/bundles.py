"""The four weekly reports written as bundles of tables.

A bundle is one Parquet dataset per report table, written together into a
fresh run folder; a manifest written after all tables succeeded makes the
run the current report.  Readers take the newest manifest, so a new run
replaces the previous report atomically and a failed run changes nothing.
Old runs are left in place for the owner's retention policy.

Detail tables are written first, each in one pass over its input, and the
summary tables are derived from the written files.  So nothing is kept in
executors that could be lost with them.  The rows of every table are counted
while it is written, logged, and kept in the manifest.

Aggregated tables are written in presentation order (keys ascending,
totals last, views and metrics in configured order); detail tables keep
their natural order, since sorting them would be a global sort.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from casemetrics.config import COMMENT_LABELS, QUEUE_METRICS, default_queue_views
from casemetrics.operators.pivots import count_pivot
from casemetrics.operators.queue import age_histogram, view_lag, view_rows, view_stats
from casemetrics.plans import comments, rate, weekly
from casemetrics.session import state_root
from casemetrics.sources import storage
from casemetrics.sources.tables import latest_export, latest_export_time, read_table


log = logging.getLogger(__name__)
Summaries = Callable[[dict[str, DataFrame]], dict[str, DataFrame]]


def write_counted(df: DataFrame, path: str, **counts: Column) -> dict[str, int]:
    """Write a table and return its number of ``rows`` and further ``counts``, taken in the same pass."""
    seen = Observation()
    df.observe(seen, F.count(F.lit(1)).alias("rows"), *[c.alias(name) for name, c in counts.items()]).write.parquet(path)
    log.info("%s: %s", path, seen.get)
    return dict(seen.get)


def write_bundle(spark: SparkSession, details: dict[str, DataFrame], summaries: Summaries, out_dir: str) -> dict:
    """Write the details and what ``summaries`` makes of them under a new run folder, then make that run current."""
    out_dir = out_dir.rstrip("/")
    runs = [n for n in storage.list_names(spark, f"{out_dir}/_current") if n.endswith(".json")]
    version = f"run-{int(max(runs)[4:-5]) + 1 if runs else 1:010d}"
    run = f"{version}-{uuid.uuid4().hex[:8]}"
    rows = {name: write_counted(df, f"{out_dir}/{run}/{name}")["rows"] for name, df in details.items()}
    written = {name: spark.read.schema(df.schema).parquet(f"{out_dir}/{run}/{name}") for name, df in details.items()}
    rows |= {name: write_counted(df, f"{out_dir}/{run}/{name}")["rows"] for name, df in summaries(written).items()}
    entry = {"run": run, "tables": sorted(rows), "rows": rows}
    storage.write_json(spark, f"{out_dir}/_current/{version}.json", entry)
    return entry


def read_bundle(spark: SparkSession, out_dir: str) -> dict[str, DataFrame]:
    """The tables of the current report."""
    names = sorted(n for n in storage.list_names(spark, f"{out_dir.rstrip('/')}/_current") if n.endswith(".json"))
    if not names:
        return {}
    entry = storage.read_json(spark, f"{out_dir.rstrip('/')}/_current/{names[-1]}")
    return {t: spark.read.parquet(f"{out_dir.rstrip('/')}/{entry['run']}/{t}") for t in entry["tables"]}


def write_rate_report(spark: SparkSession, data_dir: str, out_dir: str, on_zero: float | None = float("inf")) -> dict:
    """Category and manager rates with the enriched cases; ``on_zero`` is the rate of cases without resolutions."""
    res = rate.latest_rate_resolutions(spark, data_dir)
    details = {
        "source_data": rate.latest_enriched_cases(spark, data_dir).drop("matched"),
        "resolution_counts": res.groupBy("category", "supervisor").agg(F.count(F.lit(1)).alias("lines")),
    }

    def summaries(written: dict[str, DataFrame]) -> dict[str, DataFrame]:
        cases, counts = written["source_data"], written["resolution_counts"]
        matched = F.count("cross_check")
        return {
            "category_rates": rate.enriched_category_rates(cases, counts, on_zero=on_zero, resolution_lines="lines").orderBy("category"),
            "manager_rates": rate.manager_rate_table(cases, counts, on_zero=on_zero, resolution_lines="lines").orderBy("manager"),
            "coverage": cases.agg(F.count(F.lit(1)).alias("total_rows"), matched.alias("matched_rows"),
                                  (F.count(F.lit(1)) - matched).alias("fallback_rows")),
        }

    return write_bundle(spark, details, summaries, out_dir)


def write_weekly_scorecard(spark: SparkSession, data_dir: str, out_dir: str, as_of: dt.date | None = None) -> dict:
    """The associate scorecard with the cases and resolutions it counts."""
    if as_of is None:
        newest = latest_export_time(read_table(spark, data_dir, "resolution_rows"))
        as_of = newest.date() if newest else dt.date.today()
    cases, res = weekly.latest_weekly_inputs(spark, data_dir)
    details = {
        "regional_cases": weekly.regional_case_rows(weekly.latest_enriched_ignore_case(spark, data_dir)),
        "eligible_resolutions": weekly.eligible_resolution_rows(res),
    }

    def summaries(written: dict[str, DataFrame]) -> dict[str, DataFrame]:
        regional, eligible = written["regional_cases"], written["eligible_resolutions"]
        invalid = weekly.invalid_case_rows(regional)
        card = weekly.scorecard_of(regional, eligible, weekly.requester_sites(cases), F.lit(weekly.previous_week(as_of)))
        return {
            "invalid_cases": invalid,
            "case_counts": weekly.per_person_counts(regional, "requester", "case_count").orderBy("associate"),
            "invalid_counts": weekly.per_person_counts(invalid, "requester", "invalid_case_count").orderBy("associate"),
            "resolve_counts": weekly.per_person_counts(eligible, "associate", "resolve_count").orderBy("associate"),
            "scorecard": weekly.scorecard_constants(card).orderBy("associate"),
        }

    return write_bundle(spark, details, summaries, out_dir)


def write_queue_report(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """The queue views' lines, statistics, lag and age histogram."""
    views = F.array(*[F.lit(v.name) for v in default_queue_views()])
    metrics = F.array(*[F.lit(label) for _, label in QUEUE_METRICS])
    view_order, metric_order = F.array_position(views, F.col("view")), F.array_position(metrics, F.col("metric"))

    def summaries(written: dict[str, DataFrame]) -> dict[str, DataFrame]:
        rows = written["view_rows"]
        return {
            "view_stats": view_stats(rows).orderBy(view_order, metric_order),
            "view_lag": view_lag(rows).orderBy(view_order),
            "age_histogram": age_histogram(rows).orderBy(view_order, "position"),
        }

    return write_bundle(spark, {"view_rows": view_rows(latest_export(read_table(spark, data_dir, "queue_rows")))}, summaries, out_dir)


def write_comment_report(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """The labelled comments with their counts, pivots and breakdown by category group."""
    columns = read_table(spark, data_dir, "case_rows").columns
    after = columns.index("advisor_comments") + 1
    rows = comments.latest_grouped_labels(spark, data_dir)
    details = {"cleaned_data": rows.select(*columns[:after], "cleaned_comments", *columns[after:], "cross_check", "enriched_category", "category_group")}

    def summaries(written: dict[str, DataFrame]) -> dict[str, DataFrame]:
        rows = written["cleaned_data"].withColumn("_case_id", F.col("case_id"))
        pivot = partial(count_pivot, rows, label_col="cleaned_comments", labels=COMMENT_LABELS, count_col="_case_id")
        return {
            "label_counts": comments.label_counts(rows).orderBy("cleaned_comments"),
            "by_resolver": pivot("resolver").orderBy("resolver"),
            "by_skip_level": pivot("skip_manager", total_row=True).orderBy("is_total", "skip_manager"),
            "by_manager": pivot("requester_supervisor", total_row=True).orderBy("is_total", "requester_supervisor"),
            "by_category": comments.breakdown(rows).orderBy("position"),
        }

    return write_bundle(spark, details, summaries, out_dir)


def _published(spark: SparkSession, data_dir: str, name: str, write, table: str) -> DataFrame:
    """Write a report below the state folder, replacing the one before, and return its main table."""
    out = f"{state_root(spark)}/reports/{name}/{storage.dataset_id(data_dir)}"
    write(spark, data_dir, out)
    return read_bundle(spark, out)[table]


def published_rate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return _published(spark, data_dir, "rate", write_rate_report, "category_rates")


def published_weekly_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    constants = ("skip_manager", "category", "current_skill", "role", "tenure")
    return _published(spark, data_dir, "weekly", write_weekly_scorecard, "scorecard").drop(*constants)


def published_queue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return _published(spark, data_dir, "queue", write_queue_report, "view_stats")


def published_comment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return _published(spark, data_dir, "comments", write_comment_report, "by_category")


__all__ = [
    "published_comment_report", "published_queue_report", "published_rate_report", "published_weekly_scorecard",
    "read_bundle", "write_bundle", "write_comment_report", "write_queue_report", "write_rate_report",
    "write_weekly_scorecard",
]
