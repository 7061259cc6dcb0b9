"""Monitoring of what lands each week: snapshots, quality, overlap and lateness."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casemetrics.config import RESOLVER_TEAM
from casemetrics.functions.numeric import round_half_even
from casemetrics.functions.temporal import days_between, iso_week, iso_week_year, ntz_literal, parse_export_ts
from casemetrics.functions.text import clean_text, is_blank, is_blank_comment, na_to_null, norm_lower, ustrip
from casemetrics.operators.dedup import distinct_lines, keep_first
from casemetrics.plans import sqlparts as q
from casemetrics.plans.weekly import is_invalid_loose
from casemetrics.session import state_root
from casemetrics.sources import storage
from casemetrics.sources.tables import EXPORT_TABLES, export_times, latest_export, read_table

DATE_COLUMN = {"case_rows": "case_date", "resolution_rows": "resolved_at", "queue_rows": "create_date"}
LATE_AFTER_DAYS = 14
TRACKED = ("requester", "resolver", "gap", "site", "advisor_comments")


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest export of each export table: landing time, files and lines."""
    parts = []
    for name in EXPORT_TABLES:
        newest = latest_export(read_table(spark, data_dir, name))
        parts.append(newest.agg(
            F.lit(name).alias("table_name"),
            F.max("exported_at").alias("exported_at"),
            F.count_distinct("source_file").alias("files"),
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("source_file", "line_no").alias("distinct_lines"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def export_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table and export: repeated lines, missing or padded case IDs, bad dates.

    Lines are first reduced per (export, line) -- copies collapse there --
    and the per-export totals are summed from that, so the distinct-line
    count needs no separate distinct aggregation.
    """
    parts = []
    for name in EXPORT_TABLES:
        df = read_table(spark, data_dir, name)
        cid = na_to_null("case_id")
        date = na_to_null(DATE_COLUMN[name])
        flags = df.select(
            "exported_at", "source_file", "line_no",
            F.when(cid.isNull() | is_blank(cid), 1).otherwise(0).alias("_null"),
            F.when(cid.isNotNull() & (cid != ustrip(cid)), 1).otherwise(0).alias("_pad"),
            F.when(date.isNotNull() & ~is_blank(date) & parse_export_ts(date).isNull(), 1).otherwise(0).alias("_bad"),
        )
        per_line = flags.groupBy("exported_at", "source_file", "line_no").agg(
            F.count(F.lit(1)).alias("_n"), F.sum("_null").alias("_null"),
            F.sum("_pad").alias("_pad"), F.sum("_bad").alias("_bad"),
        )
        parts.append(per_line.groupBy("exported_at").agg(
            F.sum("_n").alias("lines"),
            (F.sum("_n") - F.count(F.lit(1))).alias("repeated_lines"),
            F.sum("_null").alias("null_case_ids"),
            F.sum("_pad").alias("padded_case_ids"),
            F.sum("_bad").alias("bad_dates"),
        ).select(F.lit(name).alias("table_name"), "exported_at",
                 *[F.col(c).cast("bigint").alias(c) for c in
                   ("lines", "repeated_lines", "null_case_ids", "padded_case_ids", "bad_dates")]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def export_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per case export: keys, new keys, keys carried from the previous export, changed ones."""
    cases = read_table(spark, data_dir, "case_rows")
    exports = export_times(cases)
    ordinal = F.create_map(*[x for i, e in enumerate(exports) for x in (ntz_literal(e), F.lit(i))])
    keyed = cases.withColumn("_key", clean_text("case_id")).where(F.col("_key").isNotNull())
    rows = keep_first(
        keyed.select("_key", "exported_at", "source_file", "line_no", *[na_to_null(c).alias(c) for c in TRACKED]),
        ["_key", "exported_at"], values=list(TRACKED), last=True,
    ).withColumn("_ord", F.element_at(ordinal, F.col("exported_at")))
    w = Window.partitionBy("_key").orderBy("_ord")
    prev = rows.select(
        "*",
        F.lag("_ord").over(w).alias("_prev_ord"),
        *[F.lag(c).over(w).alias(f"_prev_{c}") for c in TRACKED],
    )
    carried = F.coalesce(F.col("_prev_ord") == F.col("_ord") - 1, F.lit(False))
    changed: Column = F.lit(False)
    for c in TRACKED:
        changed = changed | ~F.col(c).eqNullSafe(F.col(f"_prev_{c}"))
    return prev.groupBy("exported_at").agg(
        F.count(F.lit(1)).alias("case_keys"),
        F.count_if(F.col("_prev_ord").isNull()).alias("new_keys"),
        F.count_if(carried).alias("carried_keys"),
        F.count_if(carried & changed).alias("changed_keys"),
    )


def unresolved_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case IDs of any export that no resolution export ever mentions."""
    cases = read_table(spark, data_dir, "case_rows").select(clean_text("case_id").alias("case_id"), "exported_at")
    per_case = cases.where(F.col("case_id").isNotNull()).groupBy("case_id").agg(
        F.min("exported_at").alias("first_exported_at"), F.count(F.lit(1)).alias("case_lines")
    )
    resolved = (
        read_table(spark, data_dir, "resolution_rows")
        .select(clean_text("case_id").alias("case_id"))
        .where(F.col("case_id").isNotNull())
        .distinct()
    )
    return per_case.join(resolved, "case_id", "left_anti")


def late_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case lines that landed more than two weeks after they were raised."""
    ts = parse_export_ts(na_to_null("case_date"))
    late = (
        read_table(spark, data_dir, "case_rows")
        .select("source_file", "line_no", clean_text("case_id").alias("case_id"), ts.alias("case_ts"), "exported_at")
        .where(F.timestamp_diff("MICROSECOND", F.col("case_ts"), F.col("exported_at"))
               > LATE_AFTER_DAYS * 86_400_000_000)
    )
    return distinct_lines(late).withColumn("lateness_days", days_between(F.col("exported_at"), F.col("case_ts")))


def person_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logins written in several ways (case or padding) across case and resolution exports."""
    people = (
        read_table(spark, data_dir, "case_rows").select(na_to_null("requester").alias("raw"))
        .unionByName(read_table(spark, data_dir, "resolution_rows").select(na_to_null("associate").alias("raw")))
        .where(F.col("raw").isNotNull())
        .withColumn("name", norm_lower("raw"))
        .where(F.col("name") != "")
    )
    spellings = people.groupBy("name", "raw").agg(F.count(F.lit(1)).alias("_n"))
    return (
        spellings.groupBy("name")
        .agg(F.count(F.lit(1)).alias("spellings"), F.sum("_n").cast("bigint").alias("lines"))
        .where(F.col("spellings") >= 2)
    )


def case_validation(df: DataFrame) -> DataFrame:
    """Typed case lines with the first failing check as ``reason``."""
    lines = distinct_lines(df)
    case_id = clean_text("case_id")
    requester = clean_text("requester")
    date = na_to_null("case_date")
    ts = parse_export_ts(date)
    reason = (
        F.when(case_id.isNull(), F.lit("missing case_id"))
        .when(~case_id.rlike("^[0-9]+$"), F.lit("bad case_id"))
        .when(requester.isNull(), F.lit("missing requester"))
        .when(date.isNull(), F.lit("missing date"))
        .when(ts.isNull(), F.lit("bad date"))
    )
    return lines.select(
        "source_file", "line_no", "exported_at", case_id.alias("case_id"), requester.alias("requester"),
        ts.alias("case_ts"), reason.alias("reason"),
    ).select("source_file", "line_no", "exported_at", "case_id", "requester", "case_ts",
             F.col("reason").isNull().alias("valid"), "reason")


def case_export_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and type every case export line; each run writes new clean, quarantine and count tables."""
    lines = read_table(spark, data_dir, "case_rows")
    out = f"{state_root(spark)}/case_validation/{storage.dataset_id(data_dir)}/{uuid.uuid4().hex}"
    counts = write_case_validation(lines, f"{out}/clean", f"{out}/quarantine")
    spark.createDataFrame(counts, "exported_at timestamp_ntz, reason string, lines long").write.parquet(f"{out}/counts")
    return case_validation(lines)


def write_case_validation(df: DataFrame, clean_path: str, quarantine_path: str) -> list:
    """Write valid typed lines and quarantined lines; return line counts per export and reason.

    The validated lines are persisted once so the two writes and the counts
    do not re-read and re-parse the exports.  The counts are one row per
    export and reason, a handful of rows per week.
    """
    checked = case_validation(df).persist()
    try:
        checked.where("valid").drop("valid", "reason").write.partitionBy("exported_at").parquet(clean_path)
        checked.where(~F.col("valid")).write.partitionBy("exported_at").parquet(quarantine_path)
        return checked.groupBy("exported_at", "reason").agg(F.count(F.lit(1)).alias("lines")).collect()
    finally:
        checked.unpersist()


def team_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests answered per regional team member per export."""
    team = (
        read_table(spark, data_dir, "case_rows")
        .select("source_file", "line_no", "exported_at", norm_lower(na_to_null("resolver")).alias("resolver"), "gap",
                "advisor_comments")
        .where(F.col("resolver").isin(*RESOLVER_TEAM))
    )
    return (
        distinct_lines(team).groupBy("exported_at", "resolver")
        .agg(
            F.count(F.lit(1)).alias("case_lines"),
            F.count_if(is_invalid_loose("gap")).alias("invalid_lines"),
            F.count_if(is_blank_comment("advisor_comments")).alias("blank_comment_lines"),
        )
    )


def site_invalid_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and invalid share per site of the newest case export."""
    cases = latest_export(read_table(spark, data_dir, "case_rows"))
    site = F.upper(clean_text("site"))
    g = (
        cases.withColumn("site", site)
        .where(F.col("site").isNotNull() & (F.col("site") != ""))
        .groupBy("site")
        .agg(F.count(F.lit(1)).alias("case_count"),
             F.count_if(is_invalid_loose(na_to_null("gap"))).alias("invalid_case_count"))
    )
    return g.withColumn("invalid_rate", round_half_even(F.col("invalid_case_count") / F.col("case_count")))


def current_case_rows(cases: DataFrame) -> DataFrame:
    """One row per trimmed case ID: its last line of its newest export."""
    keyed = cases.withColumn("_key", clean_text("case_id")).where(F.col("_key").isNotNull())
    return keep_first(
        keyed, ["_key"], order=["exported_at", "source_file", "line_no"],
        values=[c for c in cases.columns], last=True,
    ).withColumnRenamed("_key", "case_key")


def weekly_case_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and invalid requests per ISO week raised, newest version of each case."""
    cases = read_table(spark, data_dir, "case_rows")
    current = current_case_rows(cases.select("case_id", "case_date", "gap", "exported_at", "source_file", "line_no"))
    ts = parse_export_ts(na_to_null("case_date"))
    return (
        current.select(iso_week_year(ts).alias("iso_year"), iso_week(ts).alias("iso_week"),
                       is_invalid_loose(na_to_null("gap")).alias("_inv"))
        .groupBy("iso_year", "iso_week")
        .agg(F.count(F.lit(1)).alias("cases"), F.count_if("_inv").alias("invalid_cases"))
    )


# ---------------------------------------------------------------- reference SQL

def _snapshot_part(t: str) -> str:
    return (f"SELECT '{t}' AS table_name, max(exported_at) AS exported_at, count(DISTINCT source_file)::BIGINT AS files, "
            f"count(*)::BIGINT AS lines, count(DISTINCT (source_file, line_no))::BIGINT AS distinct_lines "
            f"FROM {q.latest(t)} t")


LATEST_SNAPSHOT_SQL = "\nUNION ALL\n".join(_snapshot_part(t) for t in EXPORT_TABLES)


def _quality_part(t: str) -> str:
    cid, date = q.na("case_id"), q.na(DATE_COLUMN[t])
    return f"""
SELECT '{t}' AS table_name, exported_at, count(*)::BIGINT AS lines,
       (count(*) - count(DISTINCT (source_file, line_no)))::BIGINT AS repeated_lines,
       count(*) FILTER (WHERE {cid} IS NULL OR regexp_full_match({cid}, '{q.WS}*'))::BIGINT AS null_case_ids,
       count(*) FILTER (WHERE {cid} IS NOT NULL AND {cid} <> {q.trim(cid)})::BIGINT AS padded_case_ids,
       count(*) FILTER (WHERE {date} IS NOT NULL AND NOT regexp_full_match({date}, '{q.WS}*')
                        AND {q.parse_ts(date)} IS NULL)::BIGINT AS bad_dates
FROM {t} GROUP BY exported_at"""


EXPORT_QUALITY_SUMMARY_SQL = "\nUNION ALL\n".join(_quality_part(t) for t in EXPORT_TABLES)

_CHANGED = " OR ".join(f"r.{c} IS DISTINCT FROM p.{c}" for c in TRACKED)
EXPORT_OVERLAP_SQL = f"""
WITH e AS (SELECT exported_at, row_number() OVER (ORDER BY exported_at) AS o FROM (SELECT DISTINCT exported_at FROM case_rows)),
k AS (SELECT {q.clean('case_id')} AS k, exported_at, source_file, line_no,
             {', '.join(f"{q.na(c)} AS {c}" for c in TRACKED)} FROM case_rows),
r AS (SELECT * FROM (SELECT k.*, e.o, row_number() OVER (PARTITION BY k, k.exported_at
                     ORDER BY source_file DESC, line_no DESC) AS rn FROM k JOIN e USING (exported_at)
                     WHERE k IS NOT NULL) WHERE rn = 1),
j AS (SELECT r.exported_at, r.k, p.o AS po, r.o, ({_CHANGED}) AS ch
      FROM r LEFT JOIN r p ON p.k = r.k AND p.o = r.o - 1),
f AS (SELECT r.k, r.exported_at, min(x.o) AS first_o FROM r JOIN r x ON x.k = r.k GROUP BY ALL)
SELECT j.exported_at, count(*)::BIGINT AS case_keys,
       count(*) FILTER (WHERE f.first_o = j.o)::BIGINT AS new_keys,
       count(*) FILTER (WHERE j.po IS NOT NULL)::BIGINT AS carried_keys,
       count(*) FILTER (WHERE j.po IS NOT NULL AND j.ch)::BIGINT AS changed_keys
FROM j JOIN f ON f.k = j.k AND f.exported_at = j.exported_at GROUP BY j.exported_at
"""

UNRESOLVED_CASES_SQL = f"""
WITH c AS (SELECT {q.clean('case_id')} AS case_id, exported_at FROM case_rows),
r AS (SELECT DISTINCT {q.clean('case_id')} AS case_id FROM resolution_rows)
SELECT case_id, min(exported_at) AS first_exported_at, count(*)::BIGINT AS case_lines FROM c
WHERE case_id IS NOT NULL AND case_id NOT IN (SELECT case_id FROM r WHERE case_id IS NOT NULL)
GROUP BY case_id
"""

LATE_CASES_SQL = f"""
WITH d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source_file, line_no) AS rn FROM case_rows) WHERE rn = 1),
t AS (SELECT source_file, line_no, {q.clean('case_id')} AS case_id, {q.parse_ts(q.na('case_date'))} AS case_ts, exported_at FROM d)
SELECT source_file, line_no, case_id, case_ts, exported_at,
       (epoch_us(exported_at) - epoch_us(case_ts)) / 86400e6 AS lateness_days
FROM t WHERE epoch_us(exported_at) - epoch_us(case_ts) > {LATE_AFTER_DAYS} * 86400000000
"""

PERSON_NAME_VARIANTS_SQL = f"""
WITH p AS (SELECT {q.na('requester')} AS raw FROM case_rows UNION ALL SELECT {q.na('associate')} FROM resolution_rows),
n AS (SELECT raw, lower({q.trim('raw')}) AS name FROM p WHERE raw IS NOT NULL)
SELECT name, count(DISTINCT raw)::BIGINT AS spellings, count(*)::BIGINT AS lines FROM n
WHERE name <> '' GROUP BY name HAVING count(DISTINCT raw) >= 2
"""

CASE_EXPORT_VALIDATION_SQL = f"""
WITH d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source_file, line_no) AS rn FROM case_rows) WHERE rn = 1),
t AS (SELECT source_file, line_no, exported_at, {q.clean('case_id')} AS case_id, {q.clean('requester')} AS requester,
             {q.na('case_date')} AS date_raw, {q.parse_ts(q.na('case_date'))} AS case_ts FROM d),
r AS (SELECT *, CASE WHEN case_id IS NULL THEN 'missing case_id'
                     WHEN NOT regexp_full_match(case_id, '[0-9]+') THEN 'bad case_id'
                     WHEN requester IS NULL THEN 'missing requester'
                     WHEN date_raw IS NULL THEN 'missing date'
                     WHEN case_ts IS NULL THEN 'bad date' END AS reason FROM t)
SELECT source_file, line_no, exported_at, case_id, requester, case_ts, reason IS NULL AS valid, reason FROM r
"""

TEAM_LOAD_SQL = f"""
WITH d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source_file, line_no) AS rn FROM case_rows) WHERE rn = 1),
t AS (SELECT exported_at, lower({q.clean('resolver')}) AS resolver, gap, advisor_comments FROM d)
SELECT exported_at, resolver, count(*)::BIGINT AS case_lines,
       count(*) FILTER (WHERE lower({q.trim('gap')}) = 'invalid andon')::BIGINT AS invalid_lines,
       count(*) FILTER (WHERE {q.blank_comment('advisor_comments')})::BIGINT AS blank_comment_lines
FROM t WHERE resolver IN ({q.lits(RESOLVER_TEAM)}) GROUP BY ALL
"""

SITE_INVALID_RATES_SQL = f"""
WITH t AS (SELECT upper({q.clean('site')}) AS site, {q.na('gap')} AS gap FROM {q.latest('case_rows')} x)
SELECT site, count(*)::BIGINT AS case_count,
       count(*) FILTER (WHERE lower({q.trim('gap')}) = 'invalid andon')::BIGINT AS invalid_case_count,
       {q.round4("count(*) FILTER (WHERE lower(" + q.trim('gap') + ") = 'invalid andon')::DOUBLE / count(*)")} AS invalid_rate
FROM t WHERE site IS NOT NULL AND site <> '' GROUP BY site
"""

WEEKLY_CASE_TREND_SQL = f"""
WITH k AS (SELECT *, {q.clean('case_id')} AS k FROM case_rows),
cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY k ORDER BY exported_at DESC, source_file DESC,
                      line_no DESC) AS rn FROM k WHERE k IS NOT NULL) WHERE rn = 1),
t AS (SELECT {q.parse_ts(q.na('case_date'))} AS ts, {q.na('gap')} AS gap FROM cur)
SELECT isoyear(ts)::INT AS iso_year, weekofyear(ts)::INT AS iso_week, count(*)::BIGINT AS cases,
       count(*) FILTER (WHERE lower({q.trim('gap')}) = 'invalid andon')::BIGINT AS invalid_cases
FROM t GROUP BY ALL
"""
