"""Plan checks: filters reach the scan, no cartesian products, no row-at-a-time Python."""

import re

import pytest

from casemetrics.plans import comments, rate, workload


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_only_the_fuzzy_scorer_runs_python(spark, sf_small):
    plan = _plan(rate.rate_report(spark, sf_small))
    assert "ArrowEvalPython" not in plan
    assert "ArrowEvalPython" in _plan(comments.tag_counts(spark, sf_small))


def test_hot_keys_are_reduced_before_the_shuffle(spark, sf_small):
    # keep-first and the rate counts aggregate partially in every task, so a key
    # holding a large share of rows reaches the exchange as one row per task
    keep = _plan(rate.keep_first_resolution(spark, sf_small))
    assert "partial_min_by" in keep
    rates = _plan(rate.category_rates(*rate.latest_rate_inputs(spark, sf_small)))
    assert "partial_sum" in rates and "partial_min_by" in rates


def test_skewed_keys_give_exact_results(spark):
    # made up for the test: one associate holds a third of the lines, many with no case ID
    rows = []
    for i in range(3000):
        hot = i % 3 == 0
        rows.append((None if hot and i % 2 else str(i // 4), "svc_bulkclose" if hot else f"a{i % 50}",
                     "m1", f"Cat {i % 7}", "f", i))
    res = spark.createDataFrame(rows, "case_id string, associate string, supervisor string, category string, "
                                      "source_file string, line_no long").repartition(16)
    from casemetrics.operators.dedup import keep_first

    got = {(r[0], r[1]): r[2] for r in keep_first(res, ["case_id", "associate"], values=["category"]).collect()}
    want = {}
    for cid, assoc, _, cat, _, ln in sorted(rows, key=lambda r: r[5]):
        want.setdefault((cid, assoc), cat)
    assert got == want


def test_process_map_counts_circles_without_keeping_all_cases_in_memory(spark):
    # made up for the test: case A goes back from its answer to a new question, case B is only resolved
    answers = [("A", f"2026-01-0{day} 08:00:00", f"2026-01-0{day} {hour}:00:00") for day, hour in ((2, 10), (3, 12), (3, 12))]
    tables = {
        "queue_rows": spark.createDataFrame([("A", "2026-01-01", None)], "case_id string, create_date string, transfer_date string"),
        "answer_rows": spark.createDataFrame(answers, "case_id string, raised_at string, answered_at string"),
        "resolution_rows": spark.createDataFrame([("A", "2026-01-04"), ("B", "2026-01-04"), (None, "2026-01-04")], "case_id string, resolved_at string"),
    }
    ways = workload.process_map(tables)
    # Cases are grouped only to drop repeated steps; a table of all cases and ways would fill a task's memory.
    grouped = {re.sub(r"#\d+", "", keys) for keys in re.findall(r"Aggregate\(keys=\[([^\]]*case_id[^\]]*)\]", _plan(ways))}
    assert grouped == {"case_id, at, place"}
    assert {tuple(r) for r in ways.collect()} == {
        ("start", "created", 1, 1, None, None), ("created", "asked", 1, 1, 32.0, 32.0), ("asked", "answered", 2, 1, 3.0, 3.8),
        ("answered", "asked", 1, 1, 22.0, 22.0), ("answered", "resolved", 1, 1, 12.0, 12.0), ("start", "resolved", 1, 1, None, None),
        ("resolved", "end", 2, 2, None, None)}
