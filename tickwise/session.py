"""Session settings and shared-folder helpers.

All time arithmetic in the library is in UTC, so jobs set the session time zone
to UTC.  Tables written by jobs and reliable checkpoints go under the shared
folder named by ``spark.checkpoint.dir``.  On a cluster that setting is required; a
local session without it gets a scratch folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
OUTPUT_CONF = "spark.tickwise.output.dir"


def build_session(master: str = "local[*]", app: str = "tickwise", shuffle_partitions: int = 8,
                  driver_memory: str = "8g", extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the library expects (UTC, AQE, Arrow, no UI)."""
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Bar times, calendar offsets and text dates are all defined in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder (``spark.checkpoint.dir``), also set as checkpoint dir."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach")
        # A local session runs on one machine, so its own scratch folder is shared.
        root = tempfile.mkdtemp(prefix="tickwise-")
        spark.conf.set(CHECKPOINT_CONF, root)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def _output_root(spark: SparkSession) -> str:
    return (spark.conf.get(OUTPUT_CONF, None) or f"{shared_dir(spark)}/tickwise-tables").rstrip("/")


def output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job's tables, under the configured output root."""
    return f"{_output_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def model_dir(spark: SparkSession) -> str:
    """The folder of fitted models, which jobs share."""
    return f"{_output_root(spark)}/fitted-models"
