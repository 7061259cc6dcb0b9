"""Column-level helpers (native Spark expressions) and the comment-similarity UDF."""

from casemetrics.functions.numeric import (
    numeric_cell,
    percent_text,
    rate,
    round_display,
    round_half_even,
)
from casemetrics.functions.temporal import days_between, iso_week, iso_week_year, parse_export_ts
from casemetrics.functions.text import (
    clean_text,
    collapse_hashes,
    is_blank,
    is_blank_comment,
    na_to_null,
    norm_lower,
    ustrip,
)

__all__ = [
    "clean_text", "collapse_hashes", "days_between", "is_blank", "is_blank_comment",
    "iso_week", "iso_week_year", "na_to_null", "norm_lower", "numeric_cell",
    "parse_export_ts", "percent_text", "rate", "round_display", "round_half_even", "ustrip",
]
