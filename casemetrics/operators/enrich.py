"""First-match enrichment of case rows from resolution rows.

A case row looks up the first resolution (in file order) with the same case
ID whose associate is the case's requester, and takes its category.  Two
rules exist:

* exact: names compared case-sensitively; the fallback to the requester's
  skill applies when nothing matched *or* the match has no category;
* ignore_case: names compared lower-cased; the fallback applies only when
  nothing matched (a matched null category stays null).

Null key parts match each other.  The resolution side is reduced to one row
per key before the join, so the join never multiplies case rows; reports that
share a resolution export can hand in the reduced rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemetrics.operators.dedup import keep_first


LOOKUP_KEYS = ("_rk_case", "_rk_person")


def _key(c: str, ignore_case: bool = False) -> Column:
    """A key part as text that is never null: empty for null, else ``=`` and the value."""
    value = F.lower(F.col(c)) if ignore_case else F.col(c)
    return F.coalesce(F.concat(F.lit("="), value), F.lit(""))


def first_resolutions(
    resolutions: DataFrame,
    *,
    ignore_case: bool = False,
    case_col: str = "case_id",
    person_col: str = "associate",
    category_col: str = "category",
    by: Sequence[str] = (),
) -> DataFrame:
    """One row per (case, person) key: the category of its first line."""
    res = resolutions.select(
        *by,
        _key(case_col).alias("_rk_case"),
        _key(person_col, ignore_case).alias("_rk_person"),
        F.col(category_col).alias("_r_category"),
        "source_file",
        "line_no",
    )
    return keep_first(res, [*by, "_rk_case", "_rk_person"], values=["_r_category"])


def enrich(
    cases: DataFrame,
    resolutions: DataFrame | None,
    *,
    first: DataFrame | None = None,
    ignore_case: bool = False,
    case_col: str = "case_id",
    requester_col: str = "requester",
    person_col: str = "associate",
    category_col: str = "category",
    skill_col: str = "requester_skill",
    by: Sequence[str] = (),
) -> DataFrame:
    """Case rows plus ``matched``, ``cross_check`` and ``enriched_category``.

    ``by`` names columns (such as ``exported_at``) that scope the lookup:
    a case row only matches resolutions with equal values in them.  ``first`` can
    give the result of ``first_resolutions`` for the same rule instead of ``resolutions``.
    """
    if first is None:
        first = first_resolutions(
            resolutions, ignore_case=ignore_case, case_col=case_col, person_col=person_col,
            category_col=category_col, by=by,
        )
    first = first.withColumn("_r_hit", F.lit(True))
    first = first.select(*[F.col(b).alias(f"_rb_{b}") for b in by], "_rk_case", "_rk_person", "_r_category", "_r_hit")
    left = cases.withColumns({
        "_ck_case": _key(case_col),
        "_ck_person": _key(requester_col, ignore_case),
    })
    cond = [left["_ck_case"] == first["_rk_case"], left["_ck_person"] == first["_rk_person"]]
    cond += [left[b] == first[f"_rb_{b}"] for b in by]
    joined = left.join(first, cond, "left")
    matched = F.coalesce(F.col("_r_hit"), F.lit(False))
    cross_check = F.col("_r_category")
    if ignore_case:
        enriched = F.when(matched, cross_check).otherwise(F.col(skill_col))
    else:
        enriched = F.coalesce(cross_check, F.col(skill_col))
    return joined.withColumns({
        "matched": matched,
        "cross_check": cross_check,
        "enriched_category": enriched,
    }).drop("_ck_case", "_ck_person", "_rk_case", "_rk_person", "_r_category", "_r_hit",
            *[f"_rb_{b}" for b in by])
