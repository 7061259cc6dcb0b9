"""How the reports read the cells of case and resolution exports."""

from __future__ import annotations

from pyspark.sql import DataFrame

from casemetrics.functions.text import ustrip
from casemetrics.sources.tables import null_na_cells

CASE_TRIMMED = ("case_id", "requester", "resolver", "requester_skill", "gap", "site")
RESOLUTION_TRIMMED = ("case_id", "associate", "supervisor", "category")


def trimmed(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """NA texts to null in every column, and white space removed around some."""
    return null_na_cells(df).withColumns({c: ustrip(c) for c in columns})


def rate_cases(cases: DataFrame) -> DataFrame:
    """The rate and comment reports trim only the join keys."""
    return trimmed(cases, ("case_id", "requester"))


def rate_resolutions(resolutions: DataFrame) -> DataFrame:
    return trimmed(resolutions, ("case_id", "associate"))


def weekly_cases(cases: DataFrame) -> DataFrame:
    """The scorecard trims identity, team and category columns."""
    return trimmed(cases, CASE_TRIMMED)


def weekly_resolutions(resolutions: DataFrame) -> DataFrame:
    return trimmed(resolutions, RESOLUTION_TRIMMED)
