"""Approximate people counts over the whole case history, in bounded memory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemetrics.functions.text import clean_text
from casemetrics.plans import sqlparts as q
from casemetrics.sources.tables import read_table

HEAVY_SHARE = 0.01


def normalized_requesters(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "case_rows").select(
        "exported_at", F.lower(clean_text("requester")).alias("requester")
    )


def approx_distinct_requesters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct people raising requests per weekly export, by HyperLogLog++ (1% error)."""
    people = normalized_requesters(spark, data_dir).where(
        F.col("requester").isNotNull() & (F.col("requester") != "")
    )
    return people.groupBy("exported_at").agg(
        F.count(F.lit(1)).alias("exact_lines"),
        F.approx_count_distinct("requester", rsd=0.01).alias("approx_requesters"),
    )


def approx_heavy_requesters(spark: SparkSession, data_dir: str) -> DataFrame:
    """People raising at least 1% of all requests, from one pass with a frequent-items sketch.

    Estimates are off by far less than a thousandth of all rows, so a limit slightly
    below the share misses nobody.
    """
    people = normalized_requesters(spark, data_dir).where(F.col("requester").isNotNull())
    found = people.agg(F.call_function("approx_top_k", F.col("requester"), F.lit(2 * int(1 / HEAVY_SHARE)), F.lit(20_000)).alias("top"), F.count("*").alias("total"))
    return found.select("total", F.inline("top")).where(F.col("count") >= 0.95 * HEAVY_SHARE * F.col("total")).select(
        F.col("item").alias("requester"), F.col("count").alias("est_lines"))


# ---------------------------------------------------------------- reference SQL (exact values)

DISTINCT_REQUESTERS_EXACT_SQL = f"""
WITH p AS (SELECT exported_at, lower({q.clean('requester')}) AS r FROM case_rows)
SELECT exported_at, count(*)::BIGINT AS exact_lines, count(DISTINCT r)::BIGINT AS approx_requesters
FROM p WHERE r IS NOT NULL AND r <> '' GROUP BY exported_at
"""

HEAVY_REQUESTERS_EXACT_SQL = f"""
WITH p AS (SELECT lower({q.clean('requester')}) AS r FROM case_rows),
n AS (SELECT count(*) AS n FROM p WHERE r IS NOT NULL)
SELECT r AS requester, count(*)::BIGINT AS est_lines, any_value(n.n) AS total
FROM p, n WHERE r IS NOT NULL GROUP BY r
"""
