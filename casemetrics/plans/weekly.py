"""Weekly associate scorecard and its intermediate tables.

Cases are enriched with the case-insensitive rule, narrowed to the regional
resolver team and regional categories, and counted per requester; eligible
resolutions are counted per associate; the scorecard lines the counts up
per associate with the manager and site.  All functions accept ``by`` to
scope every key by extra columns (``exported_at`` for the history).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casemetrics.config import ReportConfig
from casemetrics.functions.temporal import iso_week, parse_export_ts
from casemetrics.functions.text import ustrip
from casemetrics.operators.dedup import keep_first
from casemetrics.operators.enrich import enrich
from casemetrics.plans import sqlparts as q
from casemetrics.plans.cleaning import weekly_cases, weekly_resolutions
from casemetrics.plans.lookups import latest_first_resolutions
from casemetrics.plans.rate import latest_enriched_cases
from casemetrics.sources.tables import latest_export, latest_export_time, null_na_cells, read_table

CFG = ReportConfig()
REGIONAL_COLUMNS = (
    "source_file", "line_no", "case_id", "gap", "question", "case_ts", "site", "skill",
    "requester", "category", "resolver", "advisor_comments", "week_no",
)


def weekly_inputs(cases: DataFrame, resolutions: DataFrame) -> tuple[DataFrame, DataFrame]:
    return weekly_cases(cases), weekly_resolutions(resolutions)


def latest_weekly_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return weekly_inputs(
        latest_export(read_table(spark, data_dir, "case_rows")),
        latest_export(read_table(spark, data_dir, "resolution_rows")),
    )


def is_invalid_loose(gap: Column | str = "gap") -> Column:
    """Gap, trimmed and lower-cased, is 'invalid andon'; null is not invalid."""
    g = F.col(gap) if isinstance(gap, str) else gap
    return F.coalesce(F.lower(ustrip(g)) == CFG.invalid_gap.lower(), F.lit(False))


# ---------------------------------------------------------------- operators

def enriched_ignore_case(cases: DataFrame, resolutions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return enrich(cases, resolutions, ignore_case=True, by=by)


def latest_enriched_ignore_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest case rows with their categories from the stored first resolutions."""
    cases = weekly_cases(latest_export(read_table(spark, data_dir, "case_rows")))
    return enrich(cases, None, ignore_case=True, first=latest_first_resolutions(spark, data_dir, ignore_case=True))


def regional_case_rows(
    enriched: DataFrame, cfg: ReportConfig = CFG, by: Sequence[str] = ()
) -> DataFrame:
    """Rows answered by the resolver team in a regional case category."""
    team = [t.lower() for t in cfg.resolver_team]
    regional = enriched.where(
        F.lower("resolver").isin(*team) & F.col("enriched_category").isin(*cfg.case_categories)
    )
    ts = parse_export_ts("case_date")
    return regional.select(
        *by, "source_file", "line_no", "case_id", "gap", "question", ts.alias("case_ts"), "site",
        F.lit("Investigation").alias("skill"), "requester", F.col("enriched_category").alias("category"),
        "resolver", "advisor_comments", iso_week(ts).alias("week_no"),
    )


def invalid_case_rows(regional: DataFrame) -> DataFrame:
    return regional.where(is_invalid_loose("gap"))


def eligible_resolution_rows(resolutions: DataFrame, cfg: ReportConfig = CFG, by: Sequence[str] = ()) -> DataFrame:
    """Resolution lines in a scorecard category that name a supervisor."""
    sup = F.col("supervisor")
    return resolutions.where(
        F.col("category").isin(*cfg.resolution_categories) & sup.isNotNull() & (sup != "")
    ).select(*by, "source_file", "line_no", "case_id", "associate", "supervisor", "category",
             "resolved_at", "resolution_code")


def per_person_counts(rows: DataFrame, person: str, name: str, by: Sequence[str] = ()) -> DataFrame:
    """Rows per exact person value, null forming its own group."""
    return rows.groupBy(*by, person).agg(F.count(F.lit(1)).alias(name)).withColumnRenamed(person, "associate")


def scorecard(
    cases: DataFrame,
    resolutions: DataFrame,
    week_no: Column,
    cfg: ReportConfig = CFG,
    by: Sequence[str] = (),
    enriched: DataFrame | None = None,
) -> DataFrame:
    """One row per associate with an eligible resolution.

    ``week_no`` is a column expression so that the history can derive it
    from each export's date.  ``enriched`` can give the cases with their categories.
    """
    enriched = enriched or enriched_ignore_case(cases, resolutions, by)
    regional, eligible = regional_case_rows(enriched, cfg, by), eligible_resolution_rows(resolutions, cfg, by)
    return scorecard_of(regional, eligible, requester_sites(cases, by), week_no, by)


def requester_sites(cases: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The site on the first case row of every requester, names compared ignoring case."""
    return keep_first(
        cases.select(*by, F.lower("requester").alias("_site_key"), "site", "source_file", "line_no"),
        [*by, "_site_key"], values=["site"],
    )


def scorecard_of(regional: DataFrame, eligible: DataFrame, sites: DataFrame, week_no: Column, by: Sequence[str] = ()) -> DataFrame:
    """The scorecard of selected cases and resolutions."""
    case_counts = regional.groupBy(*by, "requester").agg(
        F.count(F.lit(1)).alias("case_count"),
        F.count_if(is_invalid_loose("gap")).alias("invalid_case_count"),
    )
    res_counts = eligible.groupBy(*by, "associate").agg(
        F.count(F.lit(1)).alias("resolve_count"),
        F.min_by("supervisor", F.struct("source_file", "line_no")).alias("manager"),
    )
    cc = case_counts.select(*[F.col(b).alias(f"_c_{b}") for b in by], "requester", "case_count", "invalid_case_count")
    st = sites.select(*[F.col(b).alias(f"_s_{b}") for b in by], "_site_key", "site")
    out = res_counts.join(
        cc, [res_counts["associate"].eqNullSafe(cc["requester"])] + [res_counts[b] == cc[f"_c_{b}"] for b in by],
        "left",
    )
    out = out.join(
        st, [F.lower(out["associate"]).eqNullSafe(st["_site_key"])] + [out[b] == st[f"_s_{b}"] for b in by], "left"
    )
    return out.select(
        *by,
        week_no.cast("int").alias("week_no"),
        "associate",
        F.coalesce("case_count", F.lit(0)).cast("bigint").alias("case_count"),
        F.col("resolve_count").cast("bigint").alias("resolve_count"),
        "manager",
        F.coalesce("invalid_case_count", F.lit(0)).cast("bigint").alias("invalid_case_count"),
        "site",
    )


def scorecard_constants(card: DataFrame) -> DataFrame:
    """The fixed columns of the published scorecard sheet."""
    return card.withColumns({
        "skip_manager": F.lit(""),
        "category": F.lit("Investigation-Regional"),
        "current_skill": F.lit("Investigation-Regional"),
        "role": F.lit("Production"),
        "tenure": F.lit(""),
    })


def previous_week(as_of: dt.date) -> int:
    """ISO week of the day a week before ``as_of``: the week being reported."""
    return (as_of - dt.timedelta(days=7)).isocalendar()[1]


# ---------------------------------------------------------------- queries

def enrich_ignore_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every newest case row with its case-insensitive resolution category."""
    return latest_enriched_ignore_case(spark, data_dir).select(
        "source_file", "line_no", "case_id", "requester", "matched", "cross_check", "enriched_category"
    )


def regional_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest case rows of the regional team and categories, with date and ISO week."""
    return regional_case_rows(latest_enriched_ignore_case(spark, data_dir))


def invalid_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regional case rows whose gap marks the request invalid."""
    return invalid_case_rows(regional_cases(spark, data_dir))


def eligible_resolutions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest resolution lines in scorecard categories that name a supervisor."""
    _, res = latest_weekly_inputs(spark, data_dir)
    return eligible_resolution_rows(res)


def associate_case_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return per_person_counts(regional_cases(spark, data_dir), "requester", "case_count")


def associate_invalid_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return per_person_counts(invalid_cases(spark, data_dir), "requester", "invalid_case_count")


def associate_resolve_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return per_person_counts(eligible_resolutions(spark, data_dir), "associate", "resolve_count")


def weekly_scorecard(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """The scorecard of the newest exports.

    ``as_of`` defaults to the landing date of the newest resolution export,
    so the report is reproducible; the week reported is the one before it.
    """
    res_raw = read_table(spark, data_dir, "resolution_rows")
    if as_of is None:
        latest = latest_export_time(res_raw)
        as_of = latest.date() if latest else dt.date.today()
    cases, res = latest_weekly_inputs(spark, data_dir)
    return scorecard(cases, res, F.lit(previous_week(as_of)), enriched=latest_enriched_ignore_case(spark, data_dir))


def enrichment_mode_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest case rows whose category differs between the exact and case-insensitive rules.

    Both enrichments are attached to the same rows, so repeated lines are
    never paired with each other's copies.
    """
    exact = latest_enriched_cases(spark, data_dir).withColumnRenamed("enriched_category", "exact_category")
    exact = exact.drop("matched", "cross_check").withColumn("_skill_t", ustrip("requester_skill"))
    first = latest_first_resolutions(spark, data_dir, ignore_case=True)
    both = enrich(exact, None, ignore_case=True, skill_col="_skill_t", first=first)
    return both.where(~F.col("exact_category").eqNullSafe(F.col("enriched_category"))).select(
        "source_file", "line_no", "exact_category", F.col("enriched_category").alias("ignore_case_category")
    )


def associate_supervisor_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Associates whose newest resolution lines name more than one supervisor."""
    res = null_na_cells(latest_export(read_table(spark, data_dir, "resolution_rows")))
    res = res.select(ustrip("associate").alias("associate"), ustrip("supervisor").alias("supervisor"),
                     "source_file", "line_no")
    res = res.where(F.col("associate").isNotNull() & F.col("supervisor").isNotNull() & (F.col("supervisor") != ""))
    pairs = res.groupBy("associate", "supervisor").agg(
        F.count(F.lit(1)).alias("_n"), F.min(F.struct("source_file", "line_no")).alias("_first")
    )
    return (
        pairs.groupBy("associate")
        .agg(
            F.count(F.lit(1)).alias("supervisors"),
            F.min_by("supervisor", "_first").alias("first_supervisor"),
            F.min_by("supervisor", F.struct((-F.col("_n")).alias("n"), F.col("supervisor"))).alias("top_supervisor"),
        )
        .where(F.col("supervisors") >= 2)
    )


# ---------------------------------------------------------------- reference SQL

_TEAM = q.lits(CFG.resolver_team)
_CASE_LIST = q.lits(CFG.case_categories)
_RES_LIST = q.lits(CFG.resolution_categories)


def _weekly_sql(history: bool) -> str:
    part = "exported_at, " if history else ""
    src_c = "case_rows" if history else q.latest("case_rows")
    src_r = "resolution_rows" if history else q.latest("resolution_rows")
    scope = "c.exported_at = f.exported_at AND " if history else ""
    return f"""
WITH c AS (
  SELECT exported_at, source_file, line_no, {q.clean('case_id')} AS case_id, {q.clean('requester')} AS requester,
         {q.clean('resolver')} AS resolver, {q.clean('requester_skill')} AS requester_skill,
         {q.clean('gap')} AS gap, {q.clean('site')} AS site, {q.na('question')} AS question,
         {q.na('advisor_comments')} AS advisor_comments, {q.na('case_date')} AS case_date
  FROM {src_c} t),
r AS (
  SELECT exported_at, source_file, line_no, {q.clean('case_id')} AS case_id, {q.clean('associate')} AS associate,
         {q.clean('supervisor')} AS supervisor, {q.clean('category')} AS category,
         {q.na('resolved_at')} AS resolved_at, {q.na('resolution_code')} AS resolution_code
  FROM {src_r} t),
f AS (
  SELECT * FROM (SELECT exported_at, case_id, lower(associate) AS person, category, 1 AS hit,
                        row_number() OVER (PARTITION BY {part}case_id, lower(associate)
                                           ORDER BY source_file, line_no) AS rn FROM r) WHERE rn = 1),
e AS (
  SELECT c.*, f.hit IS NOT NULL AS matched, f.category AS cross_check,
         CASE WHEN f.hit IS NOT NULL THEN f.category ELSE c.requester_skill END AS enriched_category
  FROM c LEFT JOIN f ON {scope}c.case_id IS NOT DISTINCT FROM f.case_id
                    AND lower(c.requester) IS NOT DISTINCT FROM f.person),
reg AS (
  SELECT exported_at, source_file, line_no, case_id, gap, question, {q.parse_ts('case_date')} AS case_ts, site,
         'Investigation' AS skill, requester, enriched_category AS category, resolver, advisor_comments
  FROM e WHERE lower(resolver) IN ({_TEAM}) AND enriched_category IN ({_CASE_LIST})),
regional AS (SELECT * EXCLUDE (exported_at), exported_at AS _x, weekofyear(case_ts)::INT AS week_no FROM reg),
invalid AS (SELECT * FROM regional WHERE lower(gap) = 'invalid andon'),
eligible AS (
  SELECT * FROM r WHERE category IN ({_RES_LIST}) AND supervisor IS NOT NULL AND supervisor <> '')
"""


_WEEKLY = _weekly_sql(False)
_COLS = ", ".join(REGIONAL_COLUMNS)

ENRICH_IGNORE_CASE_SQL = _WEEKLY + """
SELECT source_file, line_no, case_id, requester, matched, cross_check, enriched_category FROM e
"""
REGIONAL_CASES_SQL = _WEEKLY + f"SELECT {_COLS} FROM regional"
INVALID_CASES_SQL = _WEEKLY + f"SELECT {_COLS} FROM invalid"
ELIGIBLE_RESOLUTIONS_SQL = _WEEKLY + """
SELECT source_file, line_no, case_id, associate, supervisor, category, resolved_at, resolution_code FROM eligible
"""
ASSOCIATE_CASE_COUNTS_SQL = _WEEKLY + """
SELECT requester AS associate, count(*)::BIGINT AS case_count FROM regional GROUP BY requester
"""
ASSOCIATE_INVALID_COUNTS_SQL = _WEEKLY + """
SELECT requester AS associate, count(*)::BIGINT AS invalid_case_count FROM invalid GROUP BY requester
"""
ASSOCIATE_RESOLVE_COUNTS_SQL = _WEEKLY + """
SELECT associate, count(*)::BIGINT AS resolve_count FROM eligible GROUP BY associate
"""


def _scorecard_select(history: bool) -> str:
    part = "exported_at, " if history else ""
    if history:
        week = "weekofyear(ra.exported_at::DATE - INTERVAL 7 DAY)::INT"
        on_c = "ca.exported_at = ra.exported_at AND "
        on_s = "s.exported_at = ra.exported_at AND "
        lead = "ra.exported_at, "
        reg_x = "_x AS exported_at, "
    else:
        week = ("weekofyear((SELECT max(exported_at) FROM resolution_rows)::DATE - INTERVAL 7 DAY)::INT")
        on_c = on_s = lead = reg_x = ""
    return f""",
ra AS (SELECT {part}associate, count(*)::BIGINT AS resolve_count,
              arg_min(supervisor, (source_file, line_no)) AS manager FROM eligible GROUP BY ALL),
ca AS (SELECT {reg_x}requester, count(*)::BIGINT AS case_count,
              count(*) FILTER (WHERE lower(gap) = 'invalid andon')::BIGINT AS invalid_case_count
       FROM regional GROUP BY ALL),
s AS (SELECT {part}k, site FROM (SELECT {part}lower(requester) AS k, site,
             row_number() OVER (PARTITION BY {part}lower(requester) ORDER BY source_file, line_no) AS rn FROM c)
      WHERE rn = 1)
SELECT {lead}{week} AS week_no, ra.associate, coalesce(ca.case_count, 0)::BIGINT AS case_count,
       ra.resolve_count, ra.manager, coalesce(ca.invalid_case_count, 0)::BIGINT AS invalid_case_count, s.site
FROM ra LEFT JOIN ca ON {on_c}ra.associate IS NOT DISTINCT FROM ca.requester
        LEFT JOIN s ON {on_s}lower(ra.associate) IS NOT DISTINCT FROM s.k
"""


WEEKLY_SCORECARD_SQL = _WEEKLY + _scorecard_select(False)
WEEKLY_SCORECARD_HISTORY_SQL = (
    _weekly_sql(True)
    + _scorecard_select(True)
    + "WHERE ra.exported_at IN (SELECT DISTINCT exported_at FROM resolution_rows)"
)

ENRICHMENT_MODE_DIFF_SQL = f"""
WITH c AS (
  SELECT source_file, line_no, {q.clean('case_id')} AS case_id, {q.clean('requester')} AS requester,
         {q.na('requester_skill')} AS skill_raw, {q.clean('requester_skill')} AS skill_t,
         row_number() OVER () AS rid
  FROM {q.latest('case_rows')} t),
r AS (
  SELECT source_file, line_no, {q.clean('case_id')} AS case_id, {q.clean('associate')} AS associate,
         {q.na('category')} AS category_raw, {q.clean('category')} AS category_t
  FROM {q.latest('resolution_rows')} t),
fe AS (SELECT * FROM (SELECT case_id, associate, category_raw, row_number() OVER (
         PARTITION BY case_id, associate ORDER BY source_file, line_no) AS rn FROM r) WHERE rn = 1),
fi AS (SELECT * FROM (SELECT case_id, lower(associate) AS person, category_t, 1 AS hit, row_number() OVER (
         PARTITION BY case_id, lower(associate) ORDER BY source_file, line_no) AS rn FROM r) WHERE rn = 1),
e AS (
  SELECT c.source_file, c.line_no, coalesce(fe.category_raw, c.skill_raw) AS exact_category,
         CASE WHEN fi.hit IS NOT NULL THEN fi.category_t ELSE c.skill_t END AS ignore_case_category
  FROM c LEFT JOIN fe ON c.case_id IS NOT DISTINCT FROM fe.case_id AND c.requester IS NOT DISTINCT FROM fe.associate
         LEFT JOIN fi ON c.case_id IS NOT DISTINCT FROM fi.case_id AND lower(c.requester) IS NOT DISTINCT FROM fi.person)
SELECT source_file, line_no, exact_category, ignore_case_category FROM e
WHERE exact_category IS DISTINCT FROM ignore_case_category
"""

ASSOCIATE_SUPERVISOR_CONFLICTS_SQL = f"""
WITH r AS (
  SELECT {q.clean('associate')} AS associate, {q.clean('supervisor')} AS supervisor, source_file, line_no
  FROM {q.latest('resolution_rows')} t),
p AS (
  SELECT associate, supervisor, count(*) AS n, min((source_file, line_no)) AS first_pos FROM r
  WHERE associate IS NOT NULL AND supervisor IS NOT NULL AND supervisor <> '' GROUP BY ALL)
SELECT associate, count(*)::BIGINT AS supervisors, arg_min(supervisor, first_pos) AS first_supervisor,
       arg_min(supervisor, (-n, supervisor)) AS top_supervisor
FROM p GROUP BY associate HAVING count(*) >= 2
"""
