"""Resumable histories, keyed merges and streams: same result however the work is split."""

import os
import shutil
import tempfile

from pyspark.sql import functions as F

from casemetrics.functions.temporal import ntz_literals

from casemetrics.plans import comments, merges
from casemetrics.sources.tables import export_times, read_table, select_export
from casemetrics.streaming import jobs as streams

from compare import rows_of


def _rows(df):
    return rows_of(df.toPandas())


def _fresh_checkpoint(spark):
    """A new folder for stored results, so each test computes from scratch."""
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.conf.set("casemetrics.stateDir", path)
    return path


def test_merges_in_any_grouping_and_reapplied(spark, sf_small):
    cases = read_table(spark, sf_small, "case_rows")
    exports = export_times(cases)
    once = merges.merge_cases(None, cases)
    # newest first, in uneven groups, then one export applied again
    state = None
    for group in (exports[8:], exports[:3], exports[3:8], exports[5:6]):
        state = merges.merge_cases(state, cases.where(F.col("exported_at").isin(*ntz_literals(group))))
        state = spark.createDataFrame(state.collect(), state.schema)
    assert _rows(merges.case_view(state)) == _rows(merges.case_view(once))


def test_resolution_merge_stepwise_equals_all_at_once(spark, sf_small):
    _fresh_checkpoint(spark)
    all_at_once = _rows(merges.resolution_history_merge(spark, sf_small))
    _fresh_checkpoint(spark)
    stepwise = _rows(merges.resolution_history_merge(spark, sf_small, exports_per_run=5))
    assert stepwise == all_at_once


def _land_late_files(spark, source, tables, late, run):
    """Write ``tables`` without the ``late`` lines, call ``run``, then let these arrive as files of their own."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lines = {t: read_table(spark, source, t) for t in tables}
    for name, df in lines.items():
        df.where(~late).write.parquet(f"{folder}/{name}.parquet")
    run(folder)
    for name, df in lines.items():
        df.where(late).write.mode("append").parquet(f"{folder}/{name}.parquet")
    return folder


def test_merges_take_late_lines(spark, sf_small):
    _fresh_checkpoint(spark)
    late = F.col("line_no") % 7 == 0
    for table, merge in (("case_rows", merges.case_history_merge), ("resolution_rows", merges.resolution_history_merge)):
        folder = _land_late_files(spark, sf_small, [table], late, lambda folder: merge(spark, folder, exports_per_run=9).count())
        assert _rows(merge(spark, folder)) == _rows(merge(spark, sf_small))


def _land(spark, cases, exports, folder):
    """Drop one Parquet file per export into the landing folder, oldest first."""
    for e in exports:
        pdf = select_export(cases, e).toPandas()
        pdf.to_parquet(os.path.join(folder, e.strftime("case_data_%Y%m%d.parquet")),
                       coerce_timestamps="us", allow_truncated_timestamps=True, index=False)


def test_streams_survive_restarts(spark, sf_small):
    _fresh_checkpoint(spark)
    cases = read_table(spark, sf_small, "case_rows")
    exports = export_times(cases)
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    schema = cases.schema
    # the first run sees the newest exports, the restarted runs the older ones and a late second copy
    _land(spark, cases, exports[5:], landing)
    streams.land_deduplicated_lines(spark, landing, schema)
    streams.upsert_current_cases(spark, landing, schema)
    streams.stream_label_totals(spark, landing, schema)
    streams.stream_late_windows(spark, landing, schema)
    _land(spark, cases, exports[:5], landing)
    shutil.copy(os.path.join(landing, exports[-1].strftime("case_data_%Y%m%d.parquet")), os.path.join(landing, "again.parquet"))
    table = streams.land_deduplicated_lines(spark, landing, schema)
    current = streams.upsert_current_cases(spark, landing, schema)
    totals = streams.stream_label_totals(spark, landing, schema)
    again = streams.stream_label_totals(spark, landing, schema)
    windows = streams.stream_late_windows(spark, landing, schema)

    lines = cases.dropDuplicates(["source_file", "line_no"])
    assert _rows(table) == _rows(lines)
    assert _rows(current) == _rows(merges.case_view(merges.merge_cases(None, cases)))
    want = comments.label_comments(lines).groupBy("cleaned_comments").agg(F.count(F.lit(1)).alias("lines"))
    assert _rows(totals) == _rows(want)
    assert _rows(again) == _rows(want)
    assert _rows(windows) == _rows(streams.late_window_totals(lines))


def test_only_unseen_comments_are_scored(spark, sf_small):
    from casemetrics.session import state_root
    from casemetrics.sources import storage

    _fresh_checkpoint(spark)
    whole = _rows(comments.fuzzy_tag_scores(spark, sf_small))
    _fresh_checkpoint(spark)
    cases = read_table(spark, sf_small, "case_rows")
    newest = F.col("exported_at").isin(*ntz_literals(export_times(cases)[-2:]))
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    cases.where(~newest).write.parquet(f"{folder}/case_rows.parquet")
    before = comments.fuzzy_tag_scores(spark, folder).count()
    cases.where(newest).write.mode("append").parquet(f"{folder}/case_rows.parquet")
    assert _rows(comments.fuzzy_tag_scores(spark, folder)) == whole
    assert comments.fuzzy_tag_scores(spark, folder).count() == len(whole)
    root = f"{state_root(spark)}/comment_scores/{storage.dataset_id(*comments.COMMENT_TAGS)}"
    sizes = sorted(spark.read.parquet(f"{root}/{n}").count() for n in storage.list_names(spark, root))
    assert 0 < before < len(whole) and sizes == sorted([before, len(whole) - before, 0])
