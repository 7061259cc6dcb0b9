"""Session settings the jobs rely on."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def _configured(spark: SparkSession) -> str | None:
    value = spark.conf.get(CHECKPOINT_KEY, None)
    if not value:
        value = spark.sparkContext.getConf().get(CHECKPOINT_KEY, None)
    if not value and (own := spark.sparkContext.getCheckpointDir()):
        value = own.rstrip("/").rpartition("/")[0]  # without the folder that Spark adds for each session
    return value or None


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Stored tables, stream checkpoints and resumable histories live below it,
    so every executor and a restarted driver see the same files.
    """
    value = _configured(spark)
    if not value and spark.sparkContext.master.startswith("local"):
        # A single-machine session: its own temporary folder is shared by all its tasks.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="casemetrics-"))
        value = _configured(spark)
    if not value:
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; point it at a folder every executor can reach"
        )
    return value.rstrip("/")


STATE_DIR_KEY = "casemetrics.stateDir"
# Raised when stored tables, histories or streams change their layout or meaning.
STATE_FORMAT = 4


def state_root(spark: SparkSession) -> str:
    """Folder for this package's stored tables, histories and stream checkpoints.

    It lies below the session option ``casemetrics.stateDir`` when set (it can
    be changed at runtime, e.g. to keep separate runs apart), else below the
    shared checkpoint folder.
    """
    base = spark.conf.get(STATE_DIR_KEY, None) or checkpoint_root(spark)
    return f"{base.rstrip('/')}/casemetrics-state-{STATE_FORMAT}"
