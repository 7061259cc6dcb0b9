"""Where cases spend their time, and how much work to expect next week."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casemetrics.functions.temporal import days_between, ntz_literal, parse_export_ts
from casemetrics.functions.text import clean_text, na_to_null
from casemetrics.operators.dedup import distinct_lines
from casemetrics.operators.percentiles import exact_percentiles
from casemetrics.plans import sqlparts as q
from casemetrics.plans.people import filled
from casemetrics.sources.tables import export_times, read_table

# Weeks that a forecast averages; the oldest ones say little about the next.
FORECAST_WEEKS = 8


def lifecycle(cases: DataFrame, queue: DataFrame, resolutions: DataFrame) -> DataFrame:
    """One row per case of any table: when it was created, asked about, transferred and resolved.

    The tables are reduced to their dates and stacked, so all of a case's steps
    come from one aggregation instead of joins.
    """
    def at(column: str, name: str):
        return parse_export_ts(na_to_null(column)).alias(name)

    case_id = filled("case_id").alias("case_id")
    place = F.struct("exported_at", "source_file", "line_no").alias("_place")
    steps = (
        queue.select(case_id, at("create_date", "created_at"), at("transfer_date", "transferred_at"),
                     na_to_null("sheet").alias("sheet"), place)
        .unionByName(cases.select(case_id, at("case_date", "asked_at")), allowMissingColumns=True)
        .unionByName(distinct_lines(resolutions.select("case_id", "resolved_at", "source_file", "line_no"))
                     .select(case_id, at("resolved_at", "resolved_at"), F.lit(1).alias("_resolution")), allowMissingColumns=True)
    )
    return steps.where(F.col("case_id").isNotNull()).groupBy("case_id").agg(
        F.min("created_at").alias("created_at"), F.min("asked_at").alias("asked_at"),
        F.min("transferred_at").alias("transferred_at"), F.max("resolved_at").alias("resolved_at"),
        F.count("_resolution").alias("resolutions"), F.max_by("sheet", "_place").alias("review_sheet"),
    ).withColumn("days_to_resolve", days_between(F.col("resolved_at"), F.col("created_at")))


def case_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every case from creation over help request and review to resolution."""
    return lifecycle(*(read_table(spark, data_dir, t) for t in ("case_rows", "queue_rows", "resolution_rows")))


# A case's possible steps, in the order that counts when two happen at the same time.
STEPS = (("created", "queue_rows", "create_date"), ("transferred", "queue_rows", "transfer_date"), ("asked", "answer_rows", "raised_at"),
         ("answered", "answer_rows", "answered_at"), ("resolved", "resolution_rows", "resolved_at"))


def process_map(tables: dict[str, DataFrame]) -> DataFrame:
    """How often cases go directly from one step to another, and how long that takes.

    ``tables`` holds the export tables by name.  The first step of a case comes from
    'start' and its last one leads to 'end'.
    """
    steps = reduce(DataFrame.unionByName, [
        tables[table].select(filled("case_id").alias("case_id"), parse_export_ts(column).alias("at"), F.lit(place).alias("place"))
        for place, (_, table, column) in enumerate(STEPS, 1)])
    steps = steps.where(F.col("case_id").isNotNull() & F.col("at").isNotNull()).distinct()
    start, end = 0, len(STEPS) + 1
    order = Window.partitionBy("case_id").orderBy("at", "place")
    moves = steps.withColumns({
        "came_from": F.coalesce(F.lag("place").over(order), F.lit(start)), "goes_on": F.lead("place").over(order).isNotNull(),
        "hours": F.coalesce(F.timestamp_diff("SECOND", F.lag("at").over(order), F.col("at")) / 3600, F.lit(0.0))})
    # One bit for each way between two steps: the rows are in order of cases already, so a
    # case's first move on each way is found without keeping all cases and ways in memory.
    moves = moves.withColumn("way", F.expr("shiftleft(1L, came_from * 8 + place)"))
    gone = F.bit_or("way").over(order.rowsBetween(Window.unboundedPreceding, -1))
    moves = moves.withColumn("first", F.coalesce(gone.bitwiseAND(F.col("way")) == 0, F.lit(True)))
    entered = F.struct(F.col("came_from").alias("from_place"), F.col("place").alias("to_place"), "hours", "first")
    ended = F.struct(F.col("place").alias("from_place"), F.lit(end).alias("to_place"), F.lit(0.0).alias("hours"), F.lit(True).alias("first"))
    moves = moves.select(F.inline(F.when(F.col("goes_on"), F.array(entered)).otherwise(F.array(entered, ended))))
    ways = exact_percentiles(moves, ["from_place", "to_place"], "hours", (0.5, 0.9), {"cases": F.count_if("first")})
    names = F.array(*map(F.lit, ("start", *(name for name, _, _ in STEPS), "end")))
    timed = (F.col("from_place") != start) & (F.col("to_place") != end)
    return ways.select(
        names[F.col("from_place")].alias("from_event"), names[F.col("to_place")].alias("to_event"), F.col("_n").alias("transitions"), "cases",
        F.when(timed, F.col("_p0")).alias("median_hours"), F.when(timed, F.col("_p1")).alias("tp90_hours"))


def case_process_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ways that cases take from creation to resolution, to find where they get stuck or go in circles."""
    return process_map({t: read_table(spark, data_dir, t) for t in ("queue_rows", "answer_rows", "resolution_rows")})


def forecast(resolutions: DataFrame) -> DataFrame:
    """Resolution lines expected per category next week, and for the newest week as a test.

    A forecast is the category's mean over the ``FORECAST_WEEKS`` weeks before; weeks
    without lines count as 0.  The test row uses earlier weeks only.
    """
    weeks = export_times(resolutions)
    counts = (
        distinct_lines(resolutions.select("category", "exported_at", "source_file", "line_no"))
        .select(F.lower(filled("category")).alias("category"), "exported_at").where(F.col("category").isNotNull())
        .groupBy("category", "exported_at").agg(F.count(F.lit(1)).alias("lines"))
    )

    def mean_of(chosen: list[dt.datetime]):
        lines = F.when(F.col("exported_at").isin([ntz_literal(w) for w in chosen]), F.col("lines")) if chosen else F.lit(None)
        return F.coalesce(F.sum(lines), F.lit(0)) / max(len(chosen), 1)

    newest = ntz_literal(weeks[-1]) if weeks else F.lit(None).cast("timestamp_ntz")
    totals = counts.groupBy("category").agg(
        F.coalesce(F.sum(F.when(F.col("exported_at") == newest, F.col("lines"))), F.lit(0)).alias("actual"),
        mean_of(weeks[:-1][-FORECAST_WEEKS:]).alias("backtest"), mean_of(weeks[-FORECAST_WEEKS:]).alias("next"))
    rows = F.array(
        F.struct(F.lit("backtest").alias("target"), newest.alias("week_at"), F.col("actual").alias("actual_lines"),
                 F.col("backtest").alias("forecast_lines")),
        F.struct(F.lit("next").alias("target"), (newest + F.expr("INTERVAL 7 DAYS")).alias("week_at"),
                 F.lit(None).cast("bigint").alias("actual_lines"), F.col("next").alias("forecast_lines")))
    return totals.select("category", F.inline(rows))


def weekly_workload_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next week's resolution work per category for staffing, with a test on the newest week."""
    return forecast(read_table(spark, data_dir, "resolution_rows"))


# ---------------------------------------------------------------- reference SQL

_CASE = f"nullif({q.clean('case_id')}, '')"

CASE_LIFECYCLE_SQL = f"""
WITH asked AS (SELECT {_CASE} AS case_id, min({q.parse_ts(q.na('case_date'))}) AS asked_at FROM case_rows GROUP BY 1),
review AS (SELECT {_CASE} AS case_id, min({q.parse_ts(q.na('create_date'))}) AS created_at,
                  min({q.parse_ts(q.na('transfer_date'))}) AS transferred_at,
                  first({q.na('sheet')} ORDER BY exported_at DESC, source_file DESC, line_no DESC) AS review_sheet
           FROM queue_rows GROUP BY 1),
resolved AS (SELECT {_CASE} AS case_id, max({q.parse_ts(q.na('resolved_at'))}) AS resolved_at,
                    count(DISTINCT (source_file, line_no)) AS resolutions FROM resolution_rows GROUP BY 1)
SELECT case_id, created_at, asked_at, transferred_at, resolved_at, coalesce(resolutions, 0) AS resolutions, review_sheet,
       date_diff('second', created_at, resolved_at) / 86400.0::DOUBLE AS days_to_resolve
FROM asked FULL JOIN review USING (case_id) FULL JOIN resolved USING (case_id) WHERE case_id IS NOT NULL
"""

WEEKLY_WORKLOAD_FORECAST_SQL = f"""
WITH weeks AS (SELECT exported_at, row_number() OVER (ORDER BY exported_at DESC) AS age
               FROM (SELECT DISTINCT exported_at FROM resolution_rows)),
counts AS (SELECT lower(nullif({q.clean('category')}, '')) AS category, exported_at, count(DISTINCT (source_file, line_no)) AS n
           FROM resolution_rows GROUP BY ALL),
totals AS (SELECT category, coalesce(sum(n) FILTER (age = 1), 0)::BIGINT AS actual,
                  coalesce(sum(n) FILTER (age BETWEEN 2 AND {FORECAST_WEEKS + 1}), 0)
                    / (SELECT greatest(count(*), 1) FROM weeks WHERE age BETWEEN 2 AND {FORECAST_WEEKS + 1}) AS past,
                  coalesce(sum(n) FILTER (age <= {FORECAST_WEEKS}), 0)
                    / (SELECT greatest(count(*), 1) FROM weeks WHERE age <= {FORECAST_WEEKS}) AS recent
           FROM counts JOIN weeks USING (exported_at) WHERE category IS NOT NULL GROUP BY category),
newest AS (SELECT max(exported_at) AS newest_at FROM weeks)
SELECT category, 'backtest' AS target, newest_at AS week_at, actual AS actual_lines, past::DOUBLE AS forecast_lines FROM totals, newest
UNION ALL SELECT category, 'next', newest_at + INTERVAL 7 DAYS, NULL, recent::DOUBLE FROM totals, newest
"""

_STEP_ROWS = "\n  UNION ".join(
    f"SELECT nullif({q.clean('case_id')}, '') AS case_id, {q.parse_ts(column)} AS happened, {place} AS place, '{name}' AS step FROM {table}"
    for place, (name, table, column) in enumerate(STEPS))

CASE_PROCESS_MAP_SQL = f"""
WITH e AS (SELECT *, row_number() OVER w AS n, count(*) OVER (PARTITION BY case_id) AS total FROM (
  {_STEP_ROWS}) WHERE case_id IS NOT NULL AND happened IS NOT NULL
  WINDOW w AS (PARTITION BY case_id ORDER BY happened, place)),
m AS (
  SELECT b.case_id, coalesce(a.step, 'start') AS from_event, b.step AS to_event, date_diff('second', a.happened, b.happened) / 3600.0 AS hours
  FROM e b LEFT JOIN e a ON a.case_id = b.case_id AND a.n = b.n - 1
  UNION ALL SELECT case_id, step, 'end', NULL FROM e WHERE n = total)
SELECT from_event, to_event, count(*)::BIGINT AS transitions, count(DISTINCT case_id)::BIGINT AS cases,
       quantile_cont(hours, 0.5)::DOUBLE AS median_hours, quantile_cont(hours, 0.9)::DOUBLE AS tp90_hours
FROM m GROUP BY ALL
"""
