"""Order-aware deduplication.

"First" and "last" mean file order ``(source_file, line_no)`` unless told
otherwise.  They are computed as a grouped ``min_by``/``max_by`` over a
struct, which Spark aggregates partially on the map side: a key repeated
millions of times (a service account, a null key) is reduced inside each
task before the shuffle instead of being sent to one task whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemetrics.sources.tables import FILE_ORDER


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = FILE_ORDER,
    values: Sequence[str] | None = None,
    last: bool = False,
) -> DataFrame:
    """One row per key (nulls form a key): the first row by ``order``, or the last.

    The whole kept row is taken as one struct, so a null in it (a null
    category, say) is kept rather than filled from another row.
    """
    keys = list(keys)
    if values is None:
        values = [c for c in df.columns if c not in keys]
    pick = F.max_by if last else F.min_by
    kept = pick(F.struct(*[F.col(c) for c in values]), F.struct(*[F.col(c) for c in order]))
    return df.groupBy(*keys).agg(kept.alias("_kept")).select(*keys, "_kept.*")


def distinct_lines(df: DataFrame, line_key: Sequence[str] = FILE_ORDER) -> DataFrame:
    """One row per export line: a line delivered twice is an identical copy."""
    return df.dropDuplicates(list(line_key))
