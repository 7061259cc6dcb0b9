"""The stored first resolutions: used without a shuffle, made anew when files change, known to new sessions."""

import re
import tempfile

from pyspark.sql import functions as F

from casemetrics.plans import rate
from casemetrics.plans.lookups import latest_first_resolutions
from casemetrics.sources.tables import latest_export, read_table

from compare import rows_of


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_cases_go_to_the_resolutions_and_not_the_other_way(spark, sf_small):
    spark.conf.set("casemetrics.stateDir", tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = plan_of(rate.latest_enriched_cases(spark, sf_small))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    join = plan[plan.index("SortMergeJoin"):]
    assert join.count("Exchange hashpartitioning") == 1
    assert re.search(r"Exchange(?!.*Exchange)[\s\S]*case_rows[\s\S]*Bucketed: true", join)


def test_lookup_is_kept_until_its_files_change(spark, sf_small):
    spark.conf.set("casemetrics.stateDir", tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lines = latest_export(read_table(spark, sf_small, "resolution_rows"))
    late = F.col("line_no") % 3 == 0
    lines.where(~late).write.parquet(f"{folder}/resolution_rows.parquet")
    first = latest_first_resolutions(spark, folder)
    again = latest_first_resolutions(spark, folder)
    assert first.inputFiles() == again.inputFiles()
    # A new session knows the folder but not the table.
    name = re.search(r"casemetrics_first_resolutions_\w+", first._jdf.queryExecution().analyzed().toString())[0]
    spark.sql(f"DROP TABLE {name}")
    assert rows_of(latest_first_resolutions(spark, folder).toPandas()) == rows_of(again.toPandas())
    lines.where(late).write.mode("append").parquet(f"{folder}/resolution_rows.parquet")
    now = latest_first_resolutions(spark, folder)
    assert now.inputFiles() != again.inputFiles()
    assert rows_of(now.toPandas()) == rows_of(latest_first_resolutions(spark, sf_small).toPandas())
