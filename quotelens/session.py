"""Session settings the jobs rely on, and the shared folder they write under."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job expects: UTC wall clock, adaptive execution with skew-join splitting.
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Let Spark delete the checkpoint files of intermediates once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def cluster_conf(input_bytes: int, executor_cores_total: int, target_partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Settings for a cluster run over ``input_bytes`` of Parquet input.

    Shuffle partitions start high enough that each holds about ``target_partition_bytes`` of
    the largest shuffle (the quote join and the quote-id checks move about the size of the
    input) and never below twice the cores; adaptive execution then coalesces small ones and
    splits skewed ones. File splits are sized so a scan task reads one advisory-size chunk.
    """
    partitions = max(2 * executor_cores_total, -(-input_bytes // target_partition_bytes))
    return {
        **SESSION_CONF,
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes // 2),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(target_partition_bytes),
    }


def build_session(master: str = "local[*]", app_name: str = "quotelens", **extra: str) -> SparkSession:
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**SESSION_CONF, **extra}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for written tables and stream progress: ``spark.checkpoint.dir``.

    The configured folder itself is used (not the per-application folder Spark creates inside
    it), so ledgers, commit logs and stream progress survive a restart of the application.
    Raises when the session names none; set it to a shared filesystem path on a cluster.
    """
    directory = spark.conf.get("spark.checkpoint.dir", None)
    if not directory:
        try:
            directory = spark.sparkContext.getCheckpointDir()
        except Exception:
            directory = None
    if not directory:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return directory.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/quotelens/{job}/{uuid.uuid4().hex}"


def job_dir(spark: SparkSession, job: str) -> str:
    """The stable folder of ``job`` under the shared folder (state kept across runs)."""
    return f"{shared_dir(spark)}/quotelens/{job}"


def source_scoped_dir(spark: SparkSession, job: str, source: str) -> str:
    """Stable folder of ``job`` for one input folder, so builds of different inputs never mix."""
    import hashlib

    return f"{job_dir(spark, job)}/{hashlib.sha256(source.encode()).hexdigest()[:16]}"
