"""Session settings and the shared scratch folder.

The caller owns the SparkSession. :func:`build_session` is a convenience for
command-line runs and tests; library functions only read settings.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that matter for the jobs in this package: adaptive execution re-plans
# joins and splits skewed partitions at run time, and timestamps are UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Let Spark delete the checkpoint files it wrote once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


# Settings for large clusters (hundreds of executors, tens of TB of input).
# Scan splits of 256 MB keep per-task memory modest; adaptive execution sizes
# shuffle partitions from runtime statistics (advisory 256 MB) starting from a
# high initial count, and splits skewed join partitions: a key on a third of
# all rows (a placeholder email) is then cut into many tasks. Broadcasts stay
# at Spark's size-checked default; the jobs never force one for data-sized
# tables.
SCALE_CONF = {
    **RECOMMENDED_CONF,
    "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
    "spark.sql.shuffle.partitions": "20000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "20000",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(256 * 1024 * 1024),
    "spark.sql.parquet.compression.codec": "zstd",
}


def build_session(master: str | None = None, app_name: str = "rosterline", **conf: str) -> SparkSession:
    """Create or get a session with :data:`RECOMMENDED_CONF` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The folder for lineage cuts and staged tables, as named in ``spark.checkpoint.dir``.

    The session's setting is used when present. Without one, a local-mode
    session (one machine, so a local folder is shared by all its executors)
    gets a fresh temporary folder; on a cluster the call fails, because a
    machine-local folder would not be visible to other executors.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir()
    if not path:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
        elif sc.master.startswith("local"):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="rosterline-checkpoints-"))
        else:
            raise RuntimeError(
                "no shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
                "to a location every executor can reach"
            )
        path = sc.getCheckpointDir()
    return path.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under :func:`shared_dir` for one run's files."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"
