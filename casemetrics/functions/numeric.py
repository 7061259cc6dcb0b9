"""Numeric helpers: tolerant number cells, rates and the two rounding rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from casemetrics.functions.text import ustrip

# Optional sign, digits, optional fraction ('3', '-0.25', '.5', '7.').
NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)$"


def numeric_cell(c: Column | str) -> Column:
    """Trimmed cell text to double when it is a plain decimal number, else null.

    Spark's own cast accepts 'NaN', 'Infinity' and '1d'; a spreadsheet user
    means none of those as a duration, so the text is checked first.
    """
    s = ustrip(F.col(c) if isinstance(c, str) else c)
    return F.when(s.rlike(NUMBER_PATTERN), s.try_cast("double"))


def rate(numerator: Column, denominator: Column, on_zero: float | None = float("inf")) -> Column:
    """numerator / denominator with 0/0 = 0; a positive number over 0 gives ``on_zero``, null if that is None."""
    num = numerator.cast("double")
    return (
        F.when(denominator == 0, F.when(num == 0, F.lit(0.0)).otherwise(F.lit(on_zero).cast("double")))
        .otherwise(num / denominator.cast("double"))
    )


def round_half_even(x: Column, places: int = 4) -> Column:
    """Scale, round half to even, unscale: the rule of NumPy's round."""
    scale = float(10**places)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def round_display(x: Column, places: int = 2) -> Column:
    """Round the exact binary value to ``places`` decimals, as Python's round does."""
    return F.regexp_replace(F.format_number(x, places), ",", "").cast("double")


def percent_text(part: Column, whole: Column, places: int = 2) -> Column:
    """'12.50%' style share of part in whole; '0.00%' when whole is 0."""
    zero = "0." + "0" * places + "%"
    share = F.regexp_replace(
        F.format_number(part.cast("double") * F.lit(100.0) / whole.cast("double"), places), ",", ""
    )
    return F.when(whole == 0, F.lit(zero)).otherwise(F.concat(share, F.lit("%")))
