"""Jobs about people: one staff directory, answer times, and unusual numbers of invalid requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casemetrics.functions.temporal import parse_clock_ts
from casemetrics.functions.text import clean_text, norm_lower
from casemetrics.operators.dedup import keep_first
from casemetrics.operators.percentiles import exact_percentiles
from casemetrics.plans import sqlparts as q
from casemetrics.plans.exports import current_case_rows
from casemetrics.sources.tables import read_table

NEWEST = ("exported_at", "source_file", "line_no")
INVALID_GAP = "invalid andon"
# A person stands out with at least this many invalid requests, this many spreads above
# what their skills explain: about one in a thousand people would by chance.
OUTLIER_CASES = 5
OUTLIER_SPREADS = 3.09


def filled(column: str) -> Column:
    """Trimmed text; null where nothing was entered."""
    return F.nullif(clean_text(column), F.lit(""))


def directory(cases: DataFrame, resolutions: DataFrame) -> DataFrame:
    """One row per person named in either table, each detail from the newest line that gives it.

    All details come from one aggregation, which reduces a busy login inside each task.
    """
    none = F.lit(None).cast("string")
    asked = cases.select(
        F.lower(filled("requester")).alias("person"), filled("requester_supervisor").alias("asked_supervisor"),
        none.alias("supervisor"), filled("skip_manager").alias("skip_manager"), filled("site").alias("site"),
        filled("requester_skill").alias("skill"), *NEWEST)
    resolved = resolutions.select(
        F.lower(filled("associate")).alias("person"), none.alias("asked_supervisor"), filled("supervisor").alias("supervisor"),
        none.alias("skip_manager"), none.alias("site"), none.alias("skill"), *NEWEST)

    def newest(column: str) -> Column:
        return F.max_by(column, F.when(F.col(column).isNotNull(), F.struct(*NEWEST)))

    return asked.unionByName(resolved).where(F.col("person").isNotNull()).groupBy("person").agg(
        F.coalesce(newest("supervisor"), newest("asked_supervisor")).alias("supervisor"),
        *[newest(c).alias(c) for c in ("skip_manager", "site", "skill")],
        F.min("exported_at").alias("first_exported_at"), F.max("exported_at").alias("last_exported_at"),
        F.size(F.collect_set("exported_at")).cast("bigint").alias("exports"),  # one entry per weekly export
    )


def staff_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Everyone in any export with manager, skip manager, site, skill and when they appear."""
    return directory(read_table(spark, data_dir, "case_rows"), read_table(spark, data_dir, "resolution_rows"))


def answer_times(answers: DataFrame) -> DataFrame:
    """Hours from request to answer per resolver, each request by its newest line."""
    requests = keep_first(answers, ["request_id"], NEWEST, ["resolver", "raised_at", "answered_at"], last=True)
    timed = requests.select(
        F.lower(filled("resolver")).alias("resolver"), parse_clock_ts("raised_at").alias("raised"),
        parse_clock_ts("answered_at").alias("answered"),
    ).where(F.col("resolver").isNotNull())
    hours = timed.select("resolver", "answered", (F.timestamp_diff("SECOND", F.col("raised"), F.col("answered")) / 3600).alias("hours"))
    totals = hours.groupBy("resolver").agg(
        F.count(F.lit(1)).alias("requests"), F.count("answered").alias("answered"), F.count("hours").alias("measured"),
        F.avg("hours").alias("average_hours"))
    tails = exact_percentiles(hours.where(F.col("hours").isNotNull()), ["resolver"], "hours", (0.5, 0.9, 0.99))
    return totals.join(tails, "resolver", "left").select(
        *totals.columns, F.col("_p0").alias("median_hours"), F.col("_p1").alias("tp90_hours"), F.col("_p2").alias("tp99_hours"))


def resolver_answer_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who answers help requests quickly, and where they wait."""
    return answer_times(read_table(spark, data_dir, "answer_rows"))


def invalid_outliers(cases: DataFrame) -> DataFrame:
    """Invalid requests per requester beside the number their mix of skills explains.

    Cases are counted per person and skill first; everything after works on those counts.
    """
    current = current_case_rows(cases.select("case_id", "requester", "requester_skill", "gap", *NEWEST))
    counts = (
        current.select(F.lower(filled("requester")).alias("requester"), F.lower(filled("requester_skill")).alias("skill"),
                       F.coalesce(F.lower(filled("gap")) == INVALID_GAP, F.lit(False)).alias("_invalid"))
        .where(F.col("requester").isNotNull())
        .groupBy("requester", "skill").agg(F.count(F.lit(1)).alias("cases"), F.count_if("_invalid").alias("invalid_cases"))
    )
    shares = counts.groupBy(F.col("skill").alias("_skill")).agg((F.sum("invalid_cases") / F.sum("cases")).alias("_p"))
    people = counts.join(shares, F.col("skill").eqNullSafe(F.col("_skill"))).groupBy("requester").agg(
        F.sum("cases").alias("cases"), F.sum("invalid_cases").alias("invalid_cases"),
        F.sum(F.col("cases") * F.col("_p")).alias("expected_invalid"),
        F.sqrt(F.sum(F.col("cases") * F.col("_p") * (1 - F.col("_p")))).alias("spread"))
    above = F.col("invalid_cases") - F.col("expected_invalid") > OUTLIER_SPREADS * F.col("spread")
    return people.withColumn("outlier", (F.col("invalid_cases") >= OUTLIER_CASES) & above)


def invalid_request_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """People who raise clearly more invalid requests than their skills explain."""
    return invalid_outliers(read_table(spark, data_dir, "case_rows"))


# ---------------------------------------------------------------- reference SQL

def _filled(c: str) -> str:
    return f"nullif({q.clean(c)}, '')"


_NEWEST = "ORDER BY exported_at DESC, source_file DESC, line_no DESC"


def _newest(c: str) -> str:
    return f"first({c} {_NEWEST}) FILTER ({c} IS NOT NULL)"


STAFF_DIRECTORY_SQL = f"""
WITH lines AS (
  SELECT lower({_filled('requester')}) AS person, NULL AS sup, {_filled('requester_supervisor')} AS asked_sup,
         {_filled('skip_manager')} AS skip_manager, {_filled('site')} AS site, {_filled('requester_skill')} AS skill,
         exported_at, source_file, line_no FROM case_rows
  UNION ALL
  SELECT lower({_filled('associate')}), {_filled('supervisor')}, NULL, NULL, NULL, NULL,
         exported_at, source_file, line_no FROM resolution_rows)
SELECT person, coalesce({_newest('sup')}, {_newest('asked_sup')}) AS supervisor,
       {_newest('skip_manager')} AS skip_manager, {_newest('site')} AS site, {_newest('skill')} AS skill,
       min(exported_at) AS first_exported_at, max(exported_at) AS last_exported_at, count(DISTINCT exported_at) AS exports
FROM lines WHERE person IS NOT NULL GROUP BY person
"""


def _clock(c: str) -> str:
    s = q.trim(c)
    return (f"CASE WHEN regexp_full_match({s}, '\\d{{4}}-\\d{{2}}-\\d{{2}}[ T]\\d{{2}}:\\d{{2}}:\\d{{2}}') "
            f"THEN try_cast({s} AS TIMESTAMP) END")


RESOLVER_ANSWER_TIMES_SQL = f"""
WITH requests AS (
  SELECT lower({_filled('resolver')}) AS resolver, {_clock('raised_at')} AS raised, {_clock('answered_at')} AS answered
  FROM answer_rows QUALIFY row_number() OVER (PARTITION BY request_id {_NEWEST}) = 1),
h AS (SELECT *, date_diff('second', raised, answered) / 3600.0::DOUBLE AS hours FROM requests)
SELECT resolver, count(*) AS requests, count(answered) AS answered, count(hours) AS measured, avg(hours) AS average_hours,
       quantile_cont(hours, 0.5) AS median_hours, quantile_cont(hours, 0.9) AS tp90_hours, quantile_cont(hours, 0.99) AS tp99_hours
FROM h WHERE resolver IS NOT NULL GROUP BY resolver
"""

INVALID_REQUEST_OUTLIERS_SQL = f"""
WITH current_cases AS (
  SELECT lower({_filled('requester')}) AS requester, lower({_filled('requester_skill')}) AS skill,
         coalesce(lower({_filled('gap')}) = '{INVALID_GAP}', false)::INT AS invalid
  FROM case_rows WHERE {q.clean('case_id')} IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY {q.clean('case_id')} {_NEWEST}) = 1),
known AS (SELECT *, avg(invalid) OVER (PARTITION BY skill) AS p FROM current_cases WHERE requester IS NOT NULL),
people AS (SELECT requester, count(*) AS cases, sum(invalid)::BIGINT AS invalid_cases, sum(p) AS expected_invalid,
                  sqrt(sum(p * (1 - p))) AS spread FROM known GROUP BY requester)
SELECT *, invalid_cases >= {OUTLIER_CASES} AND invalid_cases - expected_invalid > {OUTLIER_SPREADS} * spread AS outlier FROM people
"""
