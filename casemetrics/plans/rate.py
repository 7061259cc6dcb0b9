"""Case-rate report: enrich cases from resolutions, then rates by category and manager.

The report works on the newest export of the case and resolution tables.
Every function here also accepts ``by=("exported_at",)`` through the
operators, which is how the per-export history reuses the same plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemetrics.config import INVALID_GAP, UNMAPPED_GROUP
from casemetrics.functions.text import norm_lower, ustrip
from casemetrics.operators.dedup import keep_first
from casemetrics.operators.enrich import enrich
from casemetrics.operators.rates import add_rates, rate_table
from casemetrics.plans import sqlparts as q
from casemetrics.plans.cleaning import rate_cases, rate_resolutions
from casemetrics.plans.lookups import latest_first_resolutions
from casemetrics.sources.tables import latest_export, read_table


# ---------------------------------------------------------------- inputs

def rate_inputs(cases: DataFrame, resolutions: DataFrame) -> tuple[DataFrame, DataFrame]:
    return rate_cases(cases), rate_resolutions(resolutions)


def latest_rate_resolutions(spark: SparkSession, data_dir: str) -> DataFrame:
    return rate_resolutions(latest_export(read_table(spark, data_dir, "resolution_rows")))


def latest_rate_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return rate_inputs(
        latest_export(read_table(spark, data_dir, "case_rows")),
        latest_export(read_table(spark, data_dir, "resolution_rows")),
    )


def is_invalid_exact(gap: str = "gap", invalid: str = INVALID_GAP):
    """Gap, trimmed, is exactly the invalid marker (case-sensitive)."""
    return F.coalesce(ustrip(gap) == invalid, F.lit(False))


# ---------------------------------------------------------------- operators over cleaned inputs

def enriched_cases(
    cases: DataFrame, resolutions: DataFrame | None, by: Sequence[str] = (), first: DataFrame | None = None
) -> DataFrame:
    return enrich(cases, resolutions, ignore_case=False, by=by, first=first)


def latest_enriched_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest case rows with their categories from the stored first resolutions."""
    cases = rate_cases(latest_export(read_table(spark, data_dir, "case_rows")))
    return enriched_cases(cases, None, first=latest_first_resolutions(spark, data_dir))


def category_rates(
    cases: DataFrame, resolutions: DataFrame, by: Sequence[str] = (), on_zero: float | None = float("inf")
) -> DataFrame:
    return enriched_category_rates(enriched_cases(cases, resolutions, by), resolutions, by, on_zero)


def enriched_category_rates(
    e: DataFrame, resolutions: DataFrame, by: Sequence[str] = (), on_zero: float | None = float("inf"),
    resolution_lines: str | None = None,
) -> DataFrame:
    return rate_table(
        resolutions, F.col("category"), e, F.col("enriched_category"), is_invalid_exact(), "category", by, on_zero, resolution_lines
    )


def manager_rate_table(
    cases: DataFrame, resolutions: DataFrame, by: Sequence[str] = (), on_zero: float | None = float("inf"),
    resolution_lines: str | None = None,
) -> DataFrame:
    return rate_table(
        resolutions, F.col("supervisor"), cases, F.col("requester_supervisor"), is_invalid_exact(), "manager", by, on_zero, resolution_lines
    )


def group_lookup(category_groups: DataFrame) -> DataFrame:
    """Normalized category name to its group; a name listed twice takes its later listing."""
    g = category_groups.select(
        norm_lower("category").alias("_key"), "group_name", "list_position"
    )
    return g.groupBy("_key").agg(F.max_by("group_name", "list_position").alias("group_name"))


def map_groups(df: DataFrame, column: str, lookup: DataFrame, out: str = "group_name") -> DataFrame:
    """Attach the group of ``column`` (trimmed, lower-cased), or Unmapped.

    The lookup is one row per listed category, a dimension that does not
    grow with the exports; the planner broadcasts it from its measured size.
    """
    keyed = df.withColumn("_gkey", norm_lower(column))
    joined = keyed.join(lookup.withColumnRenamed("group_name", "_gname"), keyed["_gkey"] == lookup["_key"], "left")
    return joined.withColumn(out, F.coalesce(F.col("_gname"), F.lit(UNMAPPED_GROUP))).drop("_gkey", "_key", "_gname")


# ---------------------------------------------------------------- queries

def keep_first_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """First line per (case_id, associate) of the newest resolution export."""
    _, res = latest_rate_inputs(spark, data_dir)
    return keep_first(
        res, ["case_id", "associate"], values=["supervisor", "category", "source_file", "line_no"]
    )


def enrich_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every newest case row with its exact-match resolution category."""
    return latest_enriched_cases(spark, data_dir).select(
        "source_file", "line_no", "case_id", "requester", "matched", "cross_check", "enriched_category"
    )


def rate_report(spark: SparkSession, data_dir: str, on_zero: float | None = float("inf")) -> DataFrame:
    """Case and invalid rates per category on the newest exports.

    ``on_zero`` is the rate of cases without resolutions: infinite, or null if None.
    """
    return enriched_category_rates(latest_enriched_cases(spark, data_dir), latest_rate_resolutions(spark, data_dir), on_zero=on_zero)


def manager_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case and invalid rates per manager on the newest exports."""
    cases, res = latest_rate_inputs(spark, data_dir)
    return manager_rate_table(cases, res)


def match_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many newest case rows the exact enrichment matched, and report sizes."""
    cases, res = latest_rate_inputs(spark, data_dir)
    e = latest_enriched_cases(spark, data_dir)
    cats = enriched_category_rates(e, res).select(F.count(F.lit(1))).scalar()
    mgrs = manager_rate_table(cases, res).select(F.count(F.lit(1))).scalar()
    return e.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if("matched").alias("matched_rows"),
        F.count("cross_check").alias("cross_check_rows"),
        F.count_if(F.col("cross_check").isNull()).alias("fallback_rows"),
    ).select("*", cats.alias("categories"), mgrs.alias("managers"))


def fallback_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requester skills that newest case rows fell back to, by how they failed to match."""
    e = latest_enriched_cases(spark, data_dir).where(F.col("cross_check").isNull())
    return e.groupBy("requester_skill").agg(
        F.count(F.lit(1)).alias("fallback_rows"),
        F.count_if(~F.col("matched")).alias("unmatched_rows"),
    )


def duplicate_resolution_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """(case_id, associate) keys with several lines in the newest resolution export."""
    _, res = latest_rate_inputs(spark, data_dir)
    return (
        res.groupBy("case_id", "associate")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("source_file", "line_no").alias("distinct_lines"),
            F.count_distinct("category").alias("categories"),
            F.min_by(F.struct("category"), F.struct("source_file", "line_no")).alias("_first"),
        )
        .where(F.col("lines") > 1)
        .select("case_id", "associate", "lines", "distinct_lines", "categories",
                F.col("_first.category").alias("first_category"))
    )


def category_group_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct resolution category value with its group and row count."""
    res = read_table(spark, data_dir, "resolution_rows")
    lookup = group_lookup(read_table(spark, data_dir, "category_groups"))
    counts = res.groupBy("category").agg(F.count(F.lit(1)).alias("rows"))
    return map_groups(counts, "category", lookup).select("category", "group_name", "rows")


def category_group_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category rates of the newest exports rolled up to category groups."""
    lookup = group_lookup(read_table(spark, data_dir, "category_groups"))
    cats = rate_report(spark, data_dir)
    grouped = map_groups(cats, "category", lookup).groupBy("group_name").agg(
        F.sum("resolve_count").cast("bigint").alias("resolve_count"),
        F.sum("case_count").cast("bigint").alias("case_count"),
        F.sum("invalid_case_count").cast("bigint").alias("invalid_case_count"),
    )
    return add_rates(grouped)


def associate_rate_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per person on the newest exports: resolutions, requests, invalid requests and rates."""
    cases, res = latest_rate_inputs(spark, data_dir)
    return rate_table(
        res, F.col("associate"), cases, F.col("requester"), is_invalid_exact(), "associate"
    )


# ---------------------------------------------------------------- reference SQL

def _rate_sql(history: bool, key: str = "category") -> str:
    scope = "exported_at, " if history else ""
    part = "exported_at, " if history else ""
    src_c = "case_rows" if history else q.latest("case_rows")
    src_r = "resolution_rows" if history else q.latest("resolution_rows")
    join_scope = "c.exported_at = f.exported_at AND " if history else ""
    if key == "category":
        r_key, c_key = "category", "enriched_category"
    else:
        r_key, c_key = "supervisor", "requester_supervisor"
    return f"""
WITH c AS (
  SELECT exported_at, {q.clean('case_id')} AS case_id, {q.clean('requester')} AS requester,
         {q.na('requester_skill')} AS requester_skill, {q.na('gap')} AS gap,
         {q.na('requester_supervisor')} AS requester_supervisor
  FROM {src_c} t),
r AS (
  SELECT exported_at, {q.clean('case_id')} AS case_id, {q.clean('associate')} AS associate,
         {q.na('category')} AS category, {q.na('supervisor')} AS supervisor, source_file, line_no
  FROM {src_r} t),
f AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {part}case_id, associate
                                              ORDER BY source_file, line_no) AS rn FROM r) WHERE rn = 1),
e AS (
  SELECT c.*, coalesce(f.category, c.requester_skill) AS enriched_category
  FROM c LEFT JOIN f ON {join_scope}c.case_id IS NOT DISTINCT FROM f.case_id
                    AND c.requester IS NOT DISTINCT FROM f.associate),
u AS (
  SELECT {scope}{r_key} AS k, 1 AS r, 0 AS c, 0 AS i FROM r
  UNION ALL
  SELECT {scope}{c_key} AS k, 0, 1, CASE WHEN {q.trim('gap')} = 'Invalid Andon' THEN 1 ELSE 0 END FROM e),
g AS (
  SELECT {scope}k, sum(r)::BIGINT AS resolve_count, sum(c)::BIGINT AS case_count,
         sum(i)::BIGINT AS invalid_case_count
  FROM u WHERE k IS NOT NULL GROUP BY ALL)
SELECT {scope}k AS {'category' if key == 'category' else 'manager'}, resolve_count, case_count, invalid_case_count,
       {q.rate('case_count', 'resolve_count')} AS case_rate,
       {q.rate('invalid_case_count', 'case_count')} AS invalid_rate
FROM g
"""


RATE_REPORT_SQL = _rate_sql(False)
MANAGER_RATES_SQL = _rate_sql(False, "manager")
RATE_HISTORY_SQL = _rate_sql(True)
MANAGER_RATE_HISTORY_SQL = _rate_sql(True, "manager")

_RES_LATEST = f"""
  SELECT {q.clean('case_id')} AS case_id, {q.clean('associate')} AS associate,
         {q.na('supervisor')} AS supervisor, {q.na('category')} AS category, source_file, line_no
  FROM {q.latest('resolution_rows')} t"""

KEEP_FIRST_RESOLUTION_SQL = f"""
SELECT case_id, associate, supervisor, category, source_file, line_no FROM (
  SELECT *, row_number() OVER (PARTITION BY case_id, associate ORDER BY source_file, line_no) AS rn
  FROM ({_RES_LATEST}))
WHERE rn = 1
"""

_ENRICH_EXACT_BODY = f"""
WITH c AS (
  SELECT source_file, line_no, {q.clean('case_id')} AS case_id, {q.clean('requester')} AS requester,
         {q.na('requester_skill')} AS requester_skill
  FROM {q.latest('case_rows')} t),
f AS (
  SELECT case_id, associate, category, 1 AS hit FROM (
    SELECT *, row_number() OVER (PARTITION BY case_id, associate ORDER BY source_file, line_no) AS rn
    FROM ({_RES_LATEST})) WHERE rn = 1),
e AS (
  SELECT c.source_file, c.line_no, c.case_id, c.requester, c.requester_skill,
         f.hit IS NOT NULL AS matched, f.category AS cross_check,
         coalesce(f.category, c.requester_skill) AS enriched_category
  FROM c LEFT JOIN f ON c.case_id IS NOT DISTINCT FROM f.case_id
                    AND c.requester IS NOT DISTINCT FROM f.associate)
"""

ENRICH_EXACT_SQL = _ENRICH_EXACT_BODY + """
SELECT source_file, line_no, case_id, requester, matched, cross_check, enriched_category FROM e
"""

FALLBACK_SKILLS_SQL = _ENRICH_EXACT_BODY + """
SELECT requester_skill, count(*)::BIGINT AS fallback_rows,
       count(*) FILTER (WHERE NOT matched)::BIGINT AS unmatched_rows
FROM e WHERE cross_check IS NULL GROUP BY requester_skill
"""

MATCH_COVERAGE_SQL = _ENRICH_EXACT_BODY + f"""
SELECT count(*)::BIGINT AS total_rows,
       count(*) FILTER (WHERE matched)::BIGINT AS matched_rows,
       count(cross_check)::BIGINT AS cross_check_rows,
       count(*) FILTER (WHERE cross_check IS NULL)::BIGINT AS fallback_rows,
       (SELECT count(*) FROM ({RATE_REPORT_SQL}))::BIGINT AS categories,
       (SELECT count(*) FROM ({MANAGER_RATES_SQL}))::BIGINT AS managers
FROM e
"""

DUPLICATE_RESOLUTION_KEYS_SQL = f"""
WITH r AS ({_RES_LATEST})
SELECT case_id, associate, count(*)::BIGINT AS lines,
       count(DISTINCT (source_file, line_no))::BIGINT AS distinct_lines,
       count(DISTINCT category)::BIGINT AS categories,
       first(category ORDER BY source_file, line_no) AS first_category
FROM r GROUP BY case_id, associate HAVING count(*) > 1
"""

_GROUP_LOOKUP = f"""
  SELECT lower({q.trim('category')}) AS gkey, arg_max(group_name, list_position) AS group_name
  FROM category_groups GROUP BY 1"""

CATEGORY_GROUP_LOOKUP_SQL = f"""
WITH g AS ({_GROUP_LOOKUP}),
r AS (SELECT category, count(*)::BIGINT AS rows FROM resolution_rows GROUP BY category)
SELECT r.category, coalesce(g.group_name, '{UNMAPPED_GROUP}') AS group_name, r.rows
FROM r LEFT JOIN g ON lower({q.trim('r.category')}) = g.gkey
"""

CATEGORY_GROUP_RATES_SQL = f"""
WITH g AS ({_GROUP_LOOKUP}),
cr AS ({RATE_REPORT_SQL}),
m AS (
  SELECT coalesce(g.group_name, '{UNMAPPED_GROUP}') AS group_name, sum(resolve_count)::BIGINT AS resolve_count,
         sum(case_count)::BIGINT AS case_count, sum(invalid_case_count)::BIGINT AS invalid_case_count
  FROM cr LEFT JOIN g ON lower({q.trim('cr.category')}) = g.gkey GROUP BY 1)
SELECT group_name, resolve_count, case_count, invalid_case_count,
       {q.rate('case_count', 'resolve_count')} AS case_rate,
       {q.rate('invalid_case_count', 'case_count')} AS invalid_rate
FROM m
"""

ASSOCIATE_RATE_SCORECARD_SQL = f"""
WITH c AS (SELECT {q.clean('requester')} AS k, {q.na('gap')} AS gap FROM {q.latest('case_rows')} t),
r AS (SELECT {q.clean('associate')} AS k FROM {q.latest('resolution_rows')} t),
u AS (SELECT k, 1 AS r, 0 AS c, 0 AS i FROM r
      UNION ALL SELECT k, 0, 1, CASE WHEN {q.trim('gap')} = 'Invalid Andon' THEN 1 ELSE 0 END FROM c),
g AS (SELECT k, sum(r)::BIGINT AS resolve_count, sum(c)::BIGINT AS case_count,
             sum(i)::BIGINT AS invalid_case_count FROM u WHERE k IS NOT NULL GROUP BY k)
SELECT k AS associate, resolve_count, case_count, invalid_case_count,
       {q.rate('case_count', 'resolve_count')} AS case_rate,
       {q.rate('invalid_case_count', 'case_count')} AS invalid_rate
FROM g
"""
