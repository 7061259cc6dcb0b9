"""Comment report: tag advisor comments, then counts, pivots and group shares.

Works on the newest case export; the category breakdown uses the exact
enrichment from the newest resolution export, mapped to category groups.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemetrics.config import BLANKS_LABEL, CATEGORY_GROUPS, COMMENT_LABELS, COMMENT_TAGS, FUZZY_THRESHOLD
from casemetrics.functions.numeric import round_half_even
from casemetrics.functions.similarity import best_tag_scores, candidate_length_bounds
from casemetrics.functions.text import WORD_CLASS, collapse_hashes, na_to_null, ustrip
from casemetrics.operators.pivots import contribution_breakdown, count_pivot
from casemetrics.operators.tagging import label_comments, normalized_comment
from casemetrics.plans import sqlparts as q
from casemetrics.plans.cleaning import rate_cases, rate_resolutions
from casemetrics.plans.lookups import latest_first_resolutions
from casemetrics.plans.rate import enriched_cases, group_lookup, map_groups
from casemetrics.session import state_root
from casemetrics.sources import storage
from casemetrics.sources.tables import latest_export, read_table


def labelled(cases: DataFrame) -> DataFrame:
    """Case rows with ``cleaned_comments`` and an NA-aware ``_case_id`` for counting."""
    return label_comments(cases).withColumn("_case_id", na_to_null("case_id"))


def latest_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled(latest_export(read_table(spark, data_dir, "case_rows")))


def label_counts(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return rows.groupBy(*by, "cleaned_comments").agg(F.count("_case_id").alias("case_count"))


def grouped_labels(cases: DataFrame, resolutions: DataFrame, groups: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Labelled case rows with the category group of their exact enrichment."""
    e = enriched_cases(labelled(rate_cases(cases)), rate_resolutions(resolutions), by)
    return map_groups(e, "enriched_category", group_lookup(groups), out="category_group")


def latest_grouped_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same for the newest exports, from the stored first resolutions."""
    cases = labelled(rate_cases(latest_export(read_table(spark, data_dir, "case_rows"))))
    e = enriched_cases(cases, None, first=latest_first_resolutions(spark, data_dir))
    return map_groups(e, "enriched_category", group_lookup(read_table(spark, data_dir, "category_groups")), out="category_group")


def breakdown(rows: DataFrame, by: Sequence[str] = (), scopes: DataFrame | None = None) -> DataFrame:
    return contribution_breakdown(
        rows, "category_group", "cleaned_comments", CATEGORY_GROUPS, COMMENT_LABELS, by, scopes
    )


# ---------------------------------------------------------------- queries

def classify_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label of every advisor comment of the newest case export."""
    return latest_labelled(spark, data_dir).select(
        "source_file", "line_no", "case_id", "advisor_comments", "cleaned_comments"
    )


def known_scores(spark: SparkSession, root: str) -> DataFrame | None:
    """All texts scored so far below a folder, each once; None if there are none."""
    batches = [f"{root}/{n}" for n in storage.list_names(spark, root) if storage.exists(spark, f"{root}/{n}/_SUCCESS")]
    if not batches:
        return None
    # Two sessions may have scored a text at the same time, with the same result.
    return spark.read.schema("text string, best_tag string, best_score double").parquet(*batches).dropDuplicates(["text"])


def remembered_scores(spark: SparkSession, texts: DataFrame) -> DataFrame:
    """``text, best_tag, best_score`` of distinct texts; only those never seen before are scored.

    Scores are kept below the state folder, apart for each list of tags.  A batch counts
    once Spark has completed it.
    """
    root = f"{state_root(spark)}/comment_scores/{storage.dataset_id(*COMMENT_TAGS)}"
    known = known_scores(spark, root)
    new = texts if known is None else texts.join(known, "text", "left_anti")
    scored = new.repartition("text").withColumn("_s", best_tag_scores(F.col("text"), COMMENT_TAGS))
    scored.select("text", "_s.best_tag", "_s.best_score").write.parquet(f"{root}/{uuid.uuid4().hex}")
    return texts.join(known_scores(spark, root), "text")


def fuzzy_tag_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best tag and score for every distinct short normalized comment of all exports."""
    lo, hi = candidate_length_bounds(COMMENT_TAGS, FUZZY_THRESHOLD)
    texts = (
        read_table(spark, data_dir, "case_rows")
        .where(F.col("advisor_comments").isNotNull())
        .select(normalized_comment("advisor_comments").alias("text"))
        .where(F.length("text").between(lo, hi))
        .distinct()
    )
    scored = remembered_scores(spark, texts)
    return scored.select("text", "best_tag", "best_score", (F.col("best_score") >= FUZZY_THRESHOLD).alias("matched"))


def tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest case rows (with a case ID) per comment label."""
    return label_counts(latest_labelled(spark, data_dir))


def resolver_tag_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = latest_labelled(spark, data_dir).withColumn("resolver", na_to_null("resolver"))
    return count_pivot(rows, "resolver", "cleaned_comments", COMMENT_LABELS, "_case_id")


def manager_tag_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = latest_labelled(spark, data_dir).withColumn("requester_supervisor", na_to_null("requester_supervisor"))
    return count_pivot(rows, "requester_supervisor", "cleaned_comments", COMMENT_LABELS, "_case_id", total_row=True)


def skip_level_tag_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = latest_labelled(spark, data_dir).withColumn("skip_manager", na_to_null("skip_manager"))
    return count_pivot(rows, "skip_manager", "cleaned_comments", COMMENT_LABELS, "_case_id", total_row=True)


def comment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 40-row tag-by-category-group breakdown of the newest exports."""
    return breakdown(latest_grouped_labels(spark, data_dir))


def manager_tag_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each supervisor's newest case rows whose comment carries a tag."""
    rows = latest_labelled(spark, data_dir).withColumn("manager", ustrip(na_to_null("requester_supervisor")))
    rows = rows.where(F.col("manager").isNotNull() & (F.col("manager") != ""))
    g = rows.groupBy("manager").agg(
        F.count(F.lit(1)).alias("case_rows"),
        F.count_if(F.col("cleaned_comments").isin(*COMMENT_TAGS)).alias("tagged_rows"),
        F.count_if(F.col("cleaned_comments") == BLANKS_LABEL).alias("blank_rows"),
    )
    den = F.col("case_rows") - F.col("blank_rows")
    share = F.when(den == 0, F.lit(0.0)).otherwise(F.col("tagged_rows") / den)
    return g.withColumn("tagged_share", round_half_even(share))


def comment_hashtag_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashtag tokens typed in advisor comments over all exports, with line counts."""
    cases = read_table(spark, data_dir, "case_rows").where(F.col("advisor_comments").isNotNull())
    tokens = F.array_distinct(F.transform(
        F.regexp_extract_all(collapse_hashes("advisor_comments"), F.lit(f"#{WORD_CLASS}+"), 0),
        lambda t: F.lower(t),
    ))
    per_line = (
        cases.select("source_file", "line_no", F.explode(tokens).alias("token"))
        .distinct()
    )
    known = [t.lower() for t in COMMENT_TAGS]
    return per_line.groupBy("token").agg(F.count(F.lit(1)).alias("lines")).withColumn(
        "is_tag", F.col("token").isin(*known)
    )


# ---------------------------------------------------------------- reference SQL

COMMENT_HASHTAG_TOKENS_SQL = f"""
WITH t AS (
  SELECT DISTINCT source_file, line_no, lower(unnest(regexp_extract_all(
           regexp_replace(advisor_comments, '#+', '#', 'g'), '#{WORD_CLASS}+'))) AS token
  FROM case_rows WHERE advisor_comments IS NOT NULL)
SELECT token, count(*)::BIGINT AS lines, token IN ({q.lits([t.lower() for t in COMMENT_TAGS])}) AS is_tag
FROM t GROUP BY token
"""
