"""Session settings the reports are tuned for, and the shared work folder.

Reports never change session settings themselves. ``recommended_conf``
lists what a cluster session should carry; ``work_dir`` finds the shared
folder (``spark.checkpoint.dir``) where jobs keep checkpoints, stream state
and staged output.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the report plans assume. Adaptive execution re-plans joins from
# runtime sizes (broadcasting only sides measured under the threshold),
# splits skewed shuffle partitions (a customer with a tenth of all payments)
# and coalesces small ones.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128MB",
    # Batch shuffles start wide enough for the largest one (a full pass over
    # the order lines) at ~128 MB per partition; adaptive execution
    # coalesces the many small shuffles back down. spark.sql.shuffle.partitions
    # stays moderate: a streaming query fixes its state partitions from it
    # when first started, and the running totals hold only a few rows.
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "20000",
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.files.maxPartitionBytes": "256MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def recommended_conf() -> dict[str, str]:
    """A copy of the settings the reports are tuned for."""
    return dict(RECOMMENDED_CONF)


def build_session(app_name: str = "diecast", master: str | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {**RECOMMENDED_CONF, **(extra or {})}
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    initial = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    if spark.sparkContext.master.startswith("local") and initial not in (extra or {}):
        # One machine: a few shuffle partitions per core are plenty.
        spark.conf.set(initial, str(4 * spark.sparkContext.defaultParallelism))
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    On a cluster this must be set (``spark.checkpoint.dir``, or
    ``SparkContext.setCheckpointDir``) to a folder every executor can
    reach. Only a local-mode session without one gets a fresh temporary
    folder, since there the driver's disk is the whole cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by all executors"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="diecast-checkpoints-"))
    return sc.getCheckpointDir()


def job_dir(spark: SparkSession, purpose: str, source: str) -> str:
    """The folder where a job over ``source`` keeps its output and progress.

    It lies in the configured ``spark.checkpoint.dir`` and is the same one in
    every session, so a job that was stopped goes on from there. Without that
    setting it is the same only within a session.
    """
    name = hashlib.sha256(source.rstrip("/").encode()).hexdigest()[:16]
    base = spark.conf.get("spark.checkpoint.dir", None) or shared_dir(spark)
    return f"{base.rstrip('/')}/{purpose}-{name}"


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the shared checkpoint folder."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/{purpose}-{uuid.uuid4().hex}"
