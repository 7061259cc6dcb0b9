"""Rate tables: counts of two sides aligned on one key, and their ratios.

Resolutions give the denominator, cases the numerator.  Both sides are
tagged and unioned, then one grouped aggregation counts everything: one
shuffle of pre-aggregated rows, instead of three aggregations and two
outer joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemetrics.functions.numeric import rate, round_half_even

RATE_COLUMNS = ("resolve_count", "case_count", "invalid_case_count", "case_rate", "invalid_rate")


def rate_table(
    resolutions: DataFrame,
    resolution_key: Column,
    cases: DataFrame,
    case_key: Column,
    case_invalid: Column,
    name: str,
    by: Sequence[str] = (),
    on_zero: float | None = float("inf"),
    resolution_lines: str | None = None,
) -> DataFrame:
    """One row per non-null key of either side, with counts and rounded rates.

    A row of ``resolutions`` counts once, or as often as its column ``resolution_lines`` says.
    Returns ``by..., name, resolve_count, case_count, invalid_case_count,
    case_rate, invalid_rate``; rates are rounded half-even to 4 places,
    0/0 gives 0 and a positive count over 0 gives ``on_zero``.
    """
    r = resolutions.select(
        *by, resolution_key.alias(name),
        (F.col(resolution_lines) if resolution_lines else F.lit(1)).alias("_r"), F.lit(0).alias("_c"), F.lit(0).alias("_i"),
    )
    c = cases.select(
        *by, case_key.alias(name),
        F.lit(0).alias("_r"), F.lit(1).alias("_c"),
        F.when(case_invalid, 1).otherwise(0).alias("_i"),
    )
    counts = (
        r.unionByName(c)
        .where(F.col(name).isNotNull())
        .groupBy(*by, name)
        .agg(
            F.sum("_r").cast("bigint").alias("resolve_count"),
            F.sum("_c").cast("bigint").alias("case_count"),
            F.sum("_i").cast("bigint").alias("invalid_case_count"),
        )
    )
    return add_rates(counts, on_zero)


def add_rates(counts: DataFrame, on_zero: float | None = float("inf")) -> DataFrame:
    """Append case_rate and invalid_rate to a table of the three counts."""
    return counts.withColumns({
        "case_rate": round_half_even(rate(F.col("case_count"), F.col("resolve_count"), on_zero)),
        "invalid_rate": round_half_even(rate(F.col("invalid_case_count"), F.col("case_count"), on_zero)),
    })
