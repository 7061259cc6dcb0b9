"""Count pivots with margins, and the per-group contribution breakdown.

Pivots are one grouped aggregation with a conditional count per label
(Spark's ``pivot`` with a fixed value list plans the same way), so every
label has a column even when it never occurs and no extra job discovers the
values.  Totals come from the same aggregation (``rollup``), never from a
second pass over the input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casemetrics.functions.numeric import percent_text
from casemetrics.operators.tagging import label_column_name

GRAND_TOTAL = "Grand Total"


def count_pivot(
    df: DataFrame,
    index: str,
    label_col: str,
    labels: Sequence[str],
    count_col: str,
    total_row: bool = False,
) -> DataFrame:
    """Rows per ``index`` value (nulls dropped), non-null ``count_col`` per label.

    Columns: index, [is_total], one per label, grand_total.  With
    ``total_row`` a final row named 'Grand Total' holds the column sums; it
    is present (all zeros) even when there are no rows.  Body and total come
    from one ``rollup`` aggregation, so the input is read and shuffled once.
    """
    names = [label_column_name(l) for l in labels]
    cells = [
        F.count(F.when(F.col(label_col) == l, F.col(count_col))).alias(n)
        for l, n in zip(labels, names)
    ]
    rows = df.where(F.col(index).isNotNull()).select(index, label_col, count_col)
    grand = sum((F.col(n) for n in names), F.lit(0)).cast("bigint")
    if not total_row:
        body = rows.groupBy(index).agg(*cells)
        return body.select(index, *names, grand.alias("grand_total"))
    # One padding row that counts nothing guarantees the total row of the rollup.
    pad = df.sparkSession.range(1).select(
        F.lit(None).cast(df.schema[index].dataType).alias(index),
        F.lit(None).cast(df.schema[label_col].dataType).alias(label_col),
        F.lit(None).cast(df.schema[count_col].dataType).alias(count_col),
    )
    rolled = rows.unionByName(pad).rollup(index).agg(*cells, F.grouping(index).alias("_total"))
    rolled = rolled.where((F.col("_total") == 1) | F.col(index).isNotNull())
    is_total = F.col("_total") == 1
    return rolled.select(
        F.when(is_total, F.lit(GRAND_TOTAL)).otherwise(F.col(index)).alias(index),
        is_total.alias("is_total"),
        *[F.col(n).cast("bigint").alias(n) for n in names],
        grand.alias("grand_total"),
    )


def contribution_breakdown(
    df: DataFrame,
    group_col: str,
    label_col: str,
    groups: Sequence[str],
    labels: Sequence[str],
    by: Sequence[str] = (),
    scopes: DataFrame | None = None,
) -> DataFrame:
    """For each group in order: a subtotal row, then one row per label with its
    count and percent of the group (text, two decimals).

    Columns: by..., position, group_name, label, case_count, contribution.
    ``scopes`` lists the ``by`` values to report (one block of rows each);
    without ``by`` a single block is produced.  Rows of other groups are
    ignored.
    """
    layout = []
    pos = 0
    for g in groups:
        pos += 1
        layout.append(F.struct(F.lit(pos).alias("position"), F.lit(g).alias("group_name"),
                               F.lit(None).cast("string").alias("label")))
        for l in labels:
            pos += 1
            layout.append(F.struct(F.lit(pos).alias("position"), F.lit(g).alias("group_name"),
                                   F.lit(l).alias("label")))
    if by:
        base = scopes.select(*by).distinct()
    else:
        base = df.sparkSession.range(1).select()
    grid = base.select(*by, F.explode(F.array(*layout)).alias("_cell")).select(*by, "_cell.*")

    counts = (
        df.where(F.col(group_col).isin(*groups))
        .groupBy(*by, F.col(group_col).alias("group_name"), F.col(label_col).alias("label"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    cells = grid.join(counts, [*by, "group_name", "label"], "left")
    n = F.coalesce(F.col("_n"), F.lit(0))
    # Group totals over the grid itself (eight rows per group), so the
    # labelled rows are aggregated once and read once.
    group_n = F.sum(n).over(Window.partitionBy(*by, "group_name"))
    is_sub = F.col("label").isNull()
    return cells.select(
        *by,
        F.col("position").cast("int").alias("position"),
        "group_name",
        "label",
        F.when(is_sub, group_n).otherwise(n).cast("bigint").alias("case_count"),
        F.when(is_sub, F.lit(None).cast("string")).otherwise(percent_text(n, group_n)).alias("contribution"),
    )
