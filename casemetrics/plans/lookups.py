"""The first resolutions of the newest export, reduced once for all reports that look cases up in them.

They are stored in buckets of their join keys, so a report shuffles its cases to the
buckets and reads the resolutions, the larger side, where they are.  A manifest
names the files that a table was made from; when these change, the next report
makes a new one.  Tables are registered in the session's catalog, which is what
tells Spark about their buckets.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from casemetrics.operators.enrich import LOOKUP_KEYS, first_resolutions
from casemetrics.plans.cleaning import rate_resolutions, weekly_resolutions
from casemetrics.session import state_root
from casemetrics.sources import storage
from casemetrics.sources.tables import export_inputs, read_table, select_export


def register(spark: SparkSession, entry: dict) -> DataFrame:
    """The stored table of a manifest, known to this session's catalog."""
    keys = ", ".join(LOOKUP_KEYS)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {entry['table']} ({entry['columns']}) USING parquet "
              f"CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {entry['buckets']} BUCKETS LOCATION '{entry['path']}'")
    return spark.table(entry["table"])


def latest_first_resolutions(spark: SparkSession, data_dir: str, ignore_case: bool = False) -> DataFrame:
    """One row per case and person of the newest resolution export, as ``enrich`` takes it."""
    lines = read_table(spark, data_dir, "resolution_rows")
    inputs = export_inputs(lines)
    newest = max(inputs, default=None)
    rule = "ignore_case" if ignore_case else "exact"
    root = f"{state_root(spark)}/first_resolutions/{storage.dataset_id(data_dir)}"
    made_from = hashlib.sha256(f"{rule} {newest} {inputs.get(newest)}".encode()).hexdigest()[:32]
    manifest = f"{root}/_manifests/{made_from}.json"
    if not storage.exists(spark, manifest):
        clean = weekly_resolutions if ignore_case else rate_resolutions
        first = first_resolutions(clean(select_export(lines, newest)), ignore_case=ignore_case)
        buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        name = uuid.uuid4().hex
        entry = {"table": f"casemetrics_first_resolutions_{name}", "path": f"{root}/{name}", "buckets": buckets,
                 "columns": ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in first.schema)}
        (first.repartition(buckets, *LOOKUP_KEYS).write.bucketBy(buckets, *LOOKUP_KEYS).sortBy(*LOOKUP_KEYS)
         .option("path", entry["path"]).saveAsTable(entry["table"]))
        if not storage.exists(spark, manifest):  # unless another session was faster
            storage.write_json(spark, manifest, entry)
    return register(spark, storage.read_json(spark, manifest))
