"""Each report against its reference SQL (DuckDB over the same tables).

Runs on the sf0.01 tables and on the small table copy with nulls, repeated
rows and repeated keys.
"""

import pytest

from casemetrics.plans import approx, rate


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sketches_within_bounds(spark, data_root, folder):
    from compare import duck

    data_dir = f"{data_root}/{folder}"
    got = {r[0]: (r[1], r[2]) for r in approx.approx_distinct_requesters(spark, data_dir).collect()}
    want = {r[0]: (r[1], r[2]) for r in duck(data_dir).execute(approx.DISTINCT_REQUESTERS_EXACT_SQL).fetchall()}
    assert set(got) == set(want)
    for k, (lines, n) in want.items():
        assert got[k][0] == lines
        assert abs(got[k][1] - n) <= 0.05 * n
    heavy = {r[0]: r[1] for r in approx.approx_heavy_requesters(spark, data_dir).collect()}
    exact = duck(data_dir).execute(approx.HEAVY_REQUESTERS_EXACT_SQL).fetchall()
    n = exact[0][2]
    counts = {r: c for r, c, _ in exact}
    assert {r for r, c in counts.items() if c >= 0.01 * n} <= set(heavy)
    assert all(counts[r] >= 0.009 * n and abs(heavy[r] - counts[r]) <= 0.001 * n for r in heavy)
