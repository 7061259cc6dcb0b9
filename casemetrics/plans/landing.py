"""From a landing folder of raw exports to the four weekly reports.

The folder holds one folder per kind (``cases``, ``resolutions``, ``queue``), and in it
one folder per export whose name ends with its time as digits (``export=20260907060000``)
and that holds the export's CSV files or workbooks.  The newest export of each kind
becomes a report table; the reports then run on these tables as on any others.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casemetrics.config import CASE_HEADERS, RESOLUTION_HEADERS
from casemetrics.functions.temporal import ntz_literal
from casemetrics.operators.queue import view_lag, view_stats
from casemetrics.plans import bundles
from casemetrics.sources import storage
from casemetrics.sources.csv_exports import load_csv_exports
from casemetrics.sources.workbooks import read_workbook_sheets, warn_of_absent_columns

QUEUE_COLUMNS = ("case_id", "queue", "category", "owner", "transfer_to_review", "in_review", "time_to_close",
                 "create_date", "transfer_date")
# Columns that files may lack: no figure depends on them, or a queue view without its filter column holds the whole sheet.
CASE_OPTIONAL, RESOLUTION_OPTIONAL, QUEUE_OPTIONAL = ("question", "category"), ("resolution_code", "notes"), ("owner", "queue", "category")
REPORTS = {"rate": bundles.write_rate_report, "weekly": bundles.write_weekly_scorecard,
           "queue": bundles.write_queue_report, "comments": bundles.write_comment_report}


def newest_export(spark: SparkSession, folder: str) -> tuple[str, dt.datetime]:
    """Folder and time of the newest export in a folder of exports."""
    found = {m[1]: name for name in storage.list_names(spark, folder) if (m := re.search(r"(\d{14,20})$", name))}
    if not found:
        raise FileNotFoundError(f"no exports in {folder}")
    digits = max(found)
    return f"{folder}/{found[digits]}", dt.datetime.strptime(digits[:14] + digits[14:].ljust(6, "0"), "%Y%m%d%H%M%S%f")


def newest_csv_export(spark: SparkSession, folder: str, headers: dict[str, str], optional: tuple[str, ...]) -> DataFrame:
    """The newest CSV export with the reports' column names; missing optional columns are null."""
    path, exported_at = newest_export(spark, folder)
    rows = load_csv_exports(spark, path, required=[h for c, h in headers.items() if c not in optional])
    columns = [(F.col(f"`{h}`") if h in rows.columns else F.lit(None).cast("string")).alias(c) for c, h in headers.items()]
    return rows.select(*columns, "source_file", F.col("file_row").alias("line_no"), ntz_literal(exported_at).alias("exported_at"))


def load_newest_exports(spark: SparkSession, folder: str, category_groups: DataFrame, tables_dir: str) -> None:
    """Write the newest export of each kind, and the category list, as the tables that reports read."""
    path, exported_at = newest_export(spark, f"{folder}/queue")
    queue = read_workbook_sheets(spark, path, QUEUE_COLUMNS, required=[c for c in QUEUE_COLUMNS if c not in QUEUE_OPTIONAL], headers=True)
    queue = queue.where(F.col("row_no").isNotNull()).drop("folder")
    tables = {
        "case_rows": newest_csv_export(spark, f"{folder}/cases", CASE_HEADERS, CASE_OPTIONAL),
        "resolution_rows": newest_csv_export(spark, f"{folder}/resolutions", RESOLUTION_HEADERS, RESOLUTION_OPTIONAL),
        "queue_rows": queue.withColumnRenamed("row_no", "line_no").withColumn("exported_at", ntz_literal(exported_at)),
        "category_groups": category_groups,
    }
    for name, table in tables.items():
        table.write.parquet(f"{tables_dir}/{name}.parquet")
    warn_of_absent_columns(spark.read.parquet(f"{tables_dir}/queue_rows.parquet"))


def write_reports(spark: SparkSession, tables_dir: str, reports_dir: str) -> None:
    """Write every table of the four reports, each replacing the report before."""
    for name, write in REPORTS.items():
        write(spark, tables_dir, f"{reports_dir}/{name}")


def report_figures(spark: SparkSession, reports_dir: str) -> DataFrame:
    """Figures of the current reports in one table: ``report, item, measure, value``, not rounded.

    A rate is null where something is divided by no resolutions at all; nothing by nothing is 0.
    """
    current = {name: bundles.read_bundle(spark, f"{reports_dir}/{name}") for name in REPORTS}

    def share(part: str, whole: str) -> Column:
        return F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).when(F.col(part) == 0, 0.0)

    rates = current["rate"]["category_rates"].withColumns({
        "case_rate": share("case_count", "resolve_count"), "invalid_rate": share("invalid_case_count", "case_count")})
    views = current["queue"]["view_rows"]
    metric = F.concat_ws(": ", "view", "metric")
    parts = [
        ("weekly", current["weekly"]["scorecard"], F.col("associate"), ("case_count", "resolve_count", "invalid_case_count")),
        ("rate", rates, F.col("category"), ("resolve_count", "case_count", "invalid_case_count", "case_rate", "invalid_rate")),
        ("queue", view_stats(views, rounded=False), metric, ("average", "tp90", "tp99")),
        ("lag", view_lag(views, rounded=False), F.col("view"), ("avg_processing_days",)),
        ("comment", current["comments"]["by_category"], F.col("position").cast("string"), ("case_count",)),
    ]
    figures = None
    for report, table, item, measures in parts:
        cells = F.array(*(F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures))
        part = table.select(F.lit(report).alias("report"), item.alias("item"), F.inline(cells))
        figures = part if figures is None else figures.unionByName(part)
    return figures
