"""Session settings and the shared checkpoint folder.

Jobs cut lineage with tables written to the folder the cluster names
in ``spark.checkpoint.dir``; on a cluster nothing here falls back to a
machine-local temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}
"""Settings the jobs assume: adaptive execution for skew and partition
sizing, UTC so posting timestamps never shift, Arrow for the one
Python-side operator, and no web UI."""


def build_session(master: str | None = None, app_name: str = "jobscope", **conf: str) -> SparkSession:
    """Create or fetch a session with the recommended settings.

    ``conf`` entries override the defaults; on a cluster leave ``master``
    unset so the launcher decides.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` and registers it with the context so
    ``DataFrame.checkpoint`` writes there.  On a cluster the setting is
    required, since a machine-local folder would not survive a lost
    executor; a single-process ``local`` master, where driver and
    executors share one disk, gets a fresh temporary folder instead.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; name a folder on shared storage for checkpoints"
            )
        path = tempfile.mkdtemp(prefix="jobscope-")
        spark.conf.set(CHECKPOINT_CONF, path)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh folder name under the checkpoint folder for one run's outputs."""
    return f"{checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def materialise(df: DataFrame) -> DataFrame:
    """Write ``df`` below the checkpoint folder and read it back, which cuts its lineage.

    Used for deltas that are computed against a table the same job later
    appends to: once written, the delta must not be recomputed.  Readers of
    the written columns read only those they need.
    """
    path = scratch_path(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
