"""Structured Streaming jobs over case export lines as they land.

Every job reads the landing folder as a file stream and commits its progress to
a checkpoint under the session's shared checkpoint folder.  Lines are compared
with those landed before from the same exports, so a line counts once however
late or often it is delivered.  Every micro-batch is recorded under its batch ID
after its files are written; a batch replayed after a restart is not applied twice.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from casemetrics.functions.temporal import parse_export_ts
from casemetrics.functions.text import na_to_null
from casemetrics.operators.merge import StoredVersions
from casemetrics.operators.tagging import label_comments
from casemetrics.plans import sqlparts as q
from casemetrics.plans.merges import CASE_HISTORY_MERGE_SQL, case_view, merge_cases
from casemetrics.plans.weekly import is_invalid_loose
from casemetrics.session import state_root
from casemetrics.sources import storage

LINE_KEY = ("source_file", "line_no")
LATE_ALLOWANCE_DAYS = 14


def job_root(spark: SparkSession, name: str, source: str) -> str:
    return f"{state_root(spark)}/{name}/{storage.dataset_id(source)}"


def read_landing(
    spark: SparkSession, folder: str, schema: StructType, file_glob: str = "*.parquet",
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Parquet files landing in ``folder`` as a stream (oldest files first).

    By default a micro-batch takes every file that has landed, so a large
    landing is merged in few batches; ``max_files_per_batch`` bounds it.
    """
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(folder)


class LandedLines:
    """Distinct export lines, one folder per micro-batch, partitioned by export."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.spark, self.root, self.schema = spark, root, schema

    def batches(self) -> list[str]:
        """Folders of the recorded batches, oldest first."""
        names = storage.list_names(self.spark, f"{self.root}/_manifests")
        return [storage.read_json(self.spark, f"{self.root}/_manifests/{n}")["folder"] for n in names if n.endswith(".json")]

    def read(self, batches: list[str] | None = None) -> DataFrame:
        batches = self.batches() if batches is None else batches
        if not batches:
            return self.spark.createDataFrame([], self.schema).withColumn("export_key", F.lit(""))
        stored = StructType([*self.schema.fields, StructField("export_key", StringType()), StructField("batch", StringType())])
        reader = self.spark.read.schema(stored).option("basePath", f"{self.root}/lines")
        return reader.parquet(*(f"{self.root}/lines/{b}" for b in batches)).drop("batch")

    def accept(self, batch: DataFrame, batch_id: int) -> None:
        """Store the batch's lines that have not landed before."""
        manifest = f"{self.root}/_manifests/{batch_id:010d}.json"
        if storage.exists(self.spark, manifest):
            return
        keyed = batch.withColumn("export_key", F.date_format("exported_at", "yyyyMMddHHmmss"))
        exports = [r[0] for r in keyed.select("export_key").distinct().collect()]  # one per export
        landed = self.read().where(F.col("export_key").isin(exports)).select(*LINE_KEY)
        folder = f"batch={batch_id:010d}-{uuid.uuid4().hex}"
        fresh = keyed.dropDuplicates(list(LINE_KEY)).join(landed, list(LINE_KEY), "left_anti")
        fresh.write.partitionBy("export_key").parquet(f"{self.root}/lines/{folder}")
        storage.write_json(self.spark, manifest, {"folder": folder})


def _run(query, checkpoint: str, sink: Callable | None = None, trigger_once: bool = True):
    writer = query.option("checkpointLocation", checkpoint)
    if sink is not None:
        writer = writer.foreachBatch(sink)
    started = writer.trigger(availableNow=True).start() if trigger_once else writer.start()
    started.awaitTermination()
    return started


def _versioned_sink(store: StoredVersions, transform: Callable[[DataFrame, StoredVersions], DataFrame]):
    """foreachBatch sink committing one version per micro-batch, idempotently."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        cur = store.current()
        if cur is not None and cur.get("batch_id", -1) >= batch_id:
            return
        store.commit(transform(batch, store), {"batch_id": batch_id})

    return sink


# ---------------------------------------------------------------- jobs over a landing folder

def land_lines(spark: SparkSession, folder: str, schema: StructType, file_glob: str = "*.parquet") -> LandedLines:
    """Land every distinct line of the files that arrived since the last run."""
    root = job_root(spark, "landed_lines", f"{folder}/{file_glob}")
    landed = LandedLines(spark, root, schema)
    _run(read_landing(spark, folder, schema, file_glob).writeStream, f"{root}/checkpoint", landed.accept)
    return landed


def land_deduplicated_lines(spark: SparkSession, folder: str, schema: StructType, file_glob: str = "*.parquet") -> DataFrame:
    """Every distinct line landed so far."""
    return land_lines(spark, folder, schema, file_glob).read().select(*schema.names)


def upsert_current_cases(spark: SparkSession, folder: str, schema: StructType, file_glob: str = "*.parquet") -> DataFrame:
    """Merge each micro-batch into the stored current-case table; returns the table."""
    root = job_root(spark, "case_upsert", f"{folder}/{file_glob}")
    store = StoredVersions(spark, f"{root}/table")
    sink = _versioned_sink(store, lambda batch, st: merge_cases(st.read(), batch))
    _run(read_landing(spark, folder, schema, file_glob).writeStream, f"{root}/checkpoint", sink)
    state = store.read()
    return case_view(state if state is not None else merge_cases(None, spark.createDataFrame([], schema)))


def _totals_job(spark: SparkSession, name: str, folder: str, schema: StructType, file_glob: str,
                totals: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Totals over all landed lines: each batch is counted once, and the counts are added up.

    ``totals`` returns a key column followed by counts.
    """
    landed = land_lines(spark, folder, schema, file_glob)
    root = job_root(spark, name, f"{folder}/{file_glob}")
    for batch in landed.batches():
        manifest = f"{root}/_manifests/{batch}.json"
        if not storage.exists(spark, manifest):
            path = f"{root}/totals/{uuid.uuid4().hex}"
            totals(landed.read([batch])).coalesce(1).write.parquet(path)
            storage.write_json(spark, manifest, {"path": path})
    paths = [storage.read_json(spark, f"{root}/_manifests/{n}")["path"] for n in storage.list_names(spark, f"{root}/_manifests")
             if n.endswith(".json")]
    empty = totals(spark.createDataFrame([], schema))
    if not paths:
        return empty
    key, *counts = empty.columns
    return spark.read.schema(empty.schema).parquet(*paths).groupBy(key).agg(*(F.sum(c).alias(c) for c in counts))


def label_totals(lines: DataFrame) -> DataFrame:
    return label_comments(lines.select("advisor_comments")).groupBy("cleaned_comments").agg(
        F.count(F.lit(1)).alias("lines")
    )


def late_window_totals(lines: DataFrame) -> DataFrame:
    """Per Monday-to-Monday week of the raising time: accepted, invalid and dropped lines.

    A line is accepted when it landed at most the allowance after its
    week ended.  The decision depends on the line alone, so it is the same
    however the exports are batched; the state is one row per week.
    """
    ts = parse_export_ts(na_to_null("case_date"))
    start = F.date_trunc("week", ts).cast("timestamp_ntz")
    deadline = start + F.expr(f"INTERVAL {7 + LATE_ALLOWANCE_DAYS} DAYS")
    accepted: Column = F.col("exported_at") <= F.col("_deadline")
    return (
        lines.select(start.alias("window_start"), deadline.alias("_deadline"), "exported_at", "gap")
        .where(F.col("window_start").isNotNull())
        .groupBy("window_start")
        .agg(
            F.count_if(accepted).alias("cases"),
            F.count_if(accepted & is_invalid_loose(na_to_null("gap"))).alias("invalid_cases"),
            F.count_if(~accepted).alias("dropped_late"),
        )
    )


def stream_label_totals(spark: SparkSession, folder: str, schema: StructType, file_glob: str = "*.parquet") -> DataFrame:
    return _totals_job(spark, "tag_totals", folder, schema, file_glob, label_totals)


def stream_late_windows(spark: SparkSession, folder: str, schema: StructType, file_glob: str = "*.parquet") -> DataFrame:
    return _totals_job(spark, "late_windows", folder, schema, file_glob, late_window_totals)


# ---------------------------------------------------------------- queries over the case table

def _case_source(spark: SparkSession, data_dir: str) -> tuple[str, StructType, str]:
    """Landing folder, schema and file pattern of the case table, a single file or a folder of part files."""
    folder = data_dir.rstrip("/")
    table = f"{folder}/case_rows.parquet"
    schema = spark.read.parquet(table).schema
    return (table, schema, "*.parquet") if storage.is_folder(spark, table) else (folder, schema, "case_rows.parquet")


def stream_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case export lines landed once each, whatever was delivered twice."""
    folder, schema, glob = _case_source(spark, data_dir)
    return land_deduplicated_lines(spark, folder, schema, glob)


def stream_case_history_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current-case table kept up to date batch by batch."""
    folder, schema, glob = _case_source(spark, data_dir)
    return upsert_current_cases(spark, folder, schema, glob)


def stream_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running comment label counts over every distinct case line."""
    folder, schema, glob = _case_source(spark, data_dir)
    return stream_label_totals(spark, folder, schema, glob)


def late_case_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly event-time request counts with a two-week lateness allowance."""
    folder, schema, glob = _case_source(spark, data_dir)
    return stream_late_windows(spark, folder, schema, glob)


# ---------------------------------------------------------------- reference SQL

_DEDUP = "SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY source_file, line_no) AS rn FROM case_rows) WHERE rn = 1"

STREAM_LINE_DEDUP_SQL = f"""
SELECT case_id, requester, requester_skill, requester_supervisor, skip_manager, resolver, gap, site, case_date,
       question, advisor_comments, category, source_file, line_no, exported_at
FROM ({_DEDUP})
"""

STREAM_CASE_HISTORY_UPSERT_SQL = CASE_HISTORY_MERGE_SQL

LATE_CASE_WINDOW_COUNTS_SQL = f"""
WITH t AS (SELECT date_trunc('week', {q.parse_ts(q.na('case_date'))})::TIMESTAMP AS ws, exported_at, {q.na('gap')} AS gap
           FROM ({_DEDUP}) d)
SELECT ws AS window_start,
       count(*) FILTER (WHERE exported_at <= ws + INTERVAL {7 + LATE_ALLOWANCE_DAYS} DAY)::BIGINT AS cases,
       count(*) FILTER (WHERE exported_at <= ws + INTERVAL {7 + LATE_ALLOWANCE_DAYS} DAY
                        AND lower({q.trim('gap')}) = 'invalid andon')::BIGINT AS invalid_cases,
       count(*) FILTER (WHERE exported_at > ws + INTERVAL {7 + LATE_ALLOWANCE_DAYS} DAY)::BIGINT AS dropped_late
FROM t WHERE ws IS NOT NULL GROUP BY ws
"""
