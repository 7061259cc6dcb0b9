"""Keyed upserts of export rows into a stored current table.

The stored state holds, per key, the winning row, the order key that made it
win, and the set of exports the key was seen in.  Merging a batch is

    winner = the row with the greater order key,
    exports = union of the export sets,

which is associative, commutative and idempotent: applying exports all at
once, one by one, in any grouping or twice gives the same table.  The batch
is reduced to one row per key (partial aggregation) before a single full
outer join with the state.

``StoredVersions`` keeps each merged state in a fresh folder and commits it
with a manifest that names it; readers take the newest manifest.  A stopped
merge leaves no manifest, so the previous version stays current.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casemetrics.sources import storage


def reduce_batch(
    rows: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    order: Sequence[str],
    export_col: str = "exported_at",
    first_within_export: bool = False,
) -> DataFrame:
    """One row per key: winning values, their order struct ``_ord`` and ``_exports``.

    The winner has the greatest export; within it, the last line in file
    order, or the first one when ``first_within_export``.
    """
    keys = list(keys)
    if first_within_export:
        per_export = rows.groupBy(*keys, export_col).agg(
            F.min_by(F.struct(*values, *order), F.struct(*order)).alias("_r")
        ).select(*keys, export_col, "_r.*")
        rows = per_export
        ordering = F.struct(F.col(export_col))
    else:
        ordering = F.struct(F.col(export_col), *[F.col(o) for o in order])
    return rows.groupBy(*keys).agg(
        F.max_by(F.struct(*values, *[F.col(o) for o in order], F.col(export_col)), ordering).alias("_row"),
        F.collect_set(export_col).alias("_exports"),
    ).select(*keys, *[F.col(f"_row.{v}").alias(v) for v in values],
             F.struct(F.col(f"_row.{export_col}").alias(export_col),
                      *[F.col(f"_row.{o}").alias(o) for o in order]).alias("_ord"),
             "_exports")


def _newer(c: Column, s: Column, first_within_export: bool, export_col: str, order: Sequence[str]) -> Column:
    """True when the batch's order struct beats the stored one."""
    if not first_within_export:
        return s.isNull() | (c.isNotNull() & (c > s))
    c_pos = F.struct(*[c[o] for o in order])
    s_pos = F.struct(*[s[o] for o in order])
    return s.isNull() | (c.isNotNull() & (
        (c[export_col] > s[export_col]) | ((c[export_col] == s[export_col]) & (c_pos < s_pos))
    ))


def merge_state(
    state: DataFrame | None,
    batch: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    order: Sequence[str],
    export_col: str = "exported_at",
    first_within_export: bool = False,
) -> DataFrame:
    """The state after applying ``batch`` (raw rows with the key columns)."""
    reduced = reduce_batch(batch, keys, values, order, export_col, first_within_export)
    if state is None:
        return reduced
    s = state.select(*[F.col(c).alias(f"s_{c}") for c in state.columns])
    c = reduced.select(*[F.col(x).alias(f"c_{x}") for x in reduced.columns])
    joined = s.join(c, [s[f"s_{k}"].eqNullSafe(c[f"c_{k}"]) for k in keys], "full_outer")
    take = _newer(F.col("c__ord"), F.col("s__ord"), first_within_export, export_col, order)
    empty = F.array().cast(state.schema["_exports"].dataType)
    return joined.select(
        *[F.when(F.col(f"s_{k}").isNull() & F.col("s__ord").isNull(), F.col(f"c_{k}"))
          .otherwise(F.col(f"s_{k}")).alias(k) for k in keys],
        *[F.when(take, F.col(f"c_{v}")).otherwise(F.col(f"s_{v}")).alias(v) for v in values],
        F.when(take, F.col("c__ord")).otherwise(F.col("s__ord")).alias("_ord"),
        F.array_union(F.coalesce("s__exports", empty), F.coalesce("c__exports", empty)).alias("_exports"),
    )


class StoredVersions:
    """Versions of a stored table, each in its own folder, committed by manifest."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.manifests = f"{self.root}/_manifests"

    def current(self) -> dict | None:
        names = sorted(n for n in storage.list_names(self.spark, self.manifests) if n.endswith(".json"))
        return storage.read_json(self.spark, f"{self.manifests}/{names[-1]}") if names else None

    def read(self) -> DataFrame | None:
        cur = self.current()
        return self.spark.read.parquet(f"{self.root}/{cur['path']}") if cur else None

    def commit(self, df: DataFrame, info: dict) -> dict:
        """Write ``df`` as the next version and make it current."""
        cur = self.current()
        version = (cur["version"] + 1) if cur else 1
        path = f"v-{version:08d}-{uuid.uuid4().hex}"
        df.write.parquet(f"{self.root}/{path}")
        entry = {**info, "version": version, "path": path}
        storage.write_json(self.spark, f"{self.manifests}/v-{version:08d}.json", entry)
        return entry
