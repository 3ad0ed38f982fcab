"""Table sinks with all-or-nothing publication.

Each write goes to a fresh version folder; the version becomes visible only when one commit
record naming it is appended to the table group's ``_commits`` log. A commit record is a single
Parquet file written by one task, so a group of tables (fact and summary, or four ledgers) is
published together or not at all, and a failed or interrupted run leaves the previously
published versions in place. Readers resolve the latest committed version per table.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMIT_SCHEMA = "commit_id string, table_name string, version string, committed_at timestamp"


def new_version() -> str:
    return f"{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:12]}"


def write_version(df: DataFrame, root: str, table: str, version: str,
                  sort_within: Sequence[str] = (), partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` as one version of ``table``; nothing reads it until it is committed."""
    path = f"{root}/{table}/versions/{version}"
    out = df.sortWithinPartitions(*sort_within) if sort_within else df
    writer = out.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def commit(spark: SparkSession, root: str, versions: dict[str, str]) -> str:
    """Append one commit record naming a version of each table; returns the commit id."""
    commit_id = new_version()
    rows = [(commit_id, table, version) for table, version in versions.items()]
    (spark.createDataFrame(rows, "commit_id string, table_name string, version string")
     .withColumn("committed_at", F.current_timestamp())
     .coalesce(1).write.mode("append").parquet(f"{root}/_commits"))
    return commit_id


def publish(spark: SparkSession, root: str, tables: dict[str, DataFrame],
            sort_within: dict[str, Sequence[str]] | None = None,
            partition_by: dict[str, Sequence[str]] | None = None,
            tag: str | None = None) -> dict[str, str]:
    """Write every table of the group into fresh version folders, then commit them together.

    ``tag`` prefixes the version name (a stream passes its epoch) so that ``is_committed`` can
    tell whether an attempt with that tag was already published; a folder left by an attempt
    that failed before its commit is never read and never overwritten.
    """
    version = f"{tag}-{new_version()}" if tag else new_version()
    for name, df in tables.items():
        write_version(df, root, name, version, (sort_within or {}).get(name, ()),
                      (partition_by or {}).get(name, ()))
    commit(spark, root, {name: version for name in tables})
    return {name: f"{root}/{name}/versions/{version}" for name in tables}


COMPACTED = "~compact"


def commits(spark: SparkSession, root: str) -> DataFrame | None:
    """The commit log, or None when nothing was ever published."""
    try:
        return spark.read.schema(COMMIT_SCHEMA).parquet(f"{root}/_commits")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def live_versions(spark: SparkSession, root: str, table: str) -> list[str]:
    """The latest compacted version of ``table`` and every version committed after it, oldest
    first. The order is that of the commits; version names carry none, since writers choose their
    own prefixes."""
    log = commits(spark, root)
    if log is None:
        return []
    own = log.where(F.col("table_name") == table).groupBy("version").agg(F.min("commit_id").alias("commit_id"))
    since = own.where(F.col("version").endswith(COMPACTED)).agg(F.max("commit_id")).first()[0]
    live = own.where(F.col("commit_id") >= since) if since else own
    return [r.version for r in live.orderBy("commit_id").collect()]


def current_path(spark: SparkSession, root: str, table: str) -> str | None:
    versions = live_versions(spark, root, table)
    return f"{root}/{table}/versions/{versions[-1]}" if versions else None


def read_current(spark: SparkSession, root: str, table: str, schema: str | None = None) -> DataFrame | None:
    """The latest committed version of ``table``, or None when nothing was published."""
    path = current_path(spark, root, table)
    if path is None:
        return None
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(path)


def _read_versions(spark: SparkSession, root: str, table: str, versions: Sequence[str], schema: str, partitioned: bool) -> DataFrame:
    paths = [f"{root}/{table}/versions/{v}" for v in versions]
    reader = spark.read.schema(schema)
    # Each version of a partitioned table has partition folders of its own, so Spark reads it as a table of its own.
    return reduce(DataFrame.unionByName, map(reader.parquet, paths)) if partitioned else reader.parquet(*paths)


def read_all_versions(spark: SparkSession, root: str, table: str, schema: str, partitioned: bool = False) -> DataFrame | None:
    """All rows of an append-only table: its latest compacted version plus later deltas."""
    versions = live_versions(spark, root, table)
    return _read_versions(spark, root, table, versions, schema, partitioned) if versions else None


def compact(spark: SparkSession, root: str, table: str, schema: str, max_deltas: int = 32,
            partition_by: Sequence[str] = ()) -> bool:
    """Fold an append-only table's deltas into one version once more than ``max_deltas`` pile up.

    The compacted version holds exactly the union of the versions it replaces, so readers see the
    same rows with far fewer folders to list. Its name is new each time: a folder left by a
    compaction that failed is in nobody's way.
    Returns whether a compaction was committed.
    """
    live = live_versions(spark, root, table)
    if len(live) <= max_deltas:
        return False
    rows = _read_versions(spark, root, table, live, schema, bool(partition_by))
    version = f"{new_version()}{COMPACTED}"
    packed = rows.hint("rebalance", *partition_by) if partition_by else rows.coalesce(max(1, rows.rdd.getNumPartitions() // max_deltas))
    write_version(packed, root, table, version, partition_by=partition_by)
    commit(spark, root, {table: version})
    return True


def is_committed(spark: SparkSession, root: str, tag: str) -> bool:
    """Whether a group published with ``tag`` has been committed."""
    log = commits(spark, root)
    return log is not None and log.where(F.col("version").startswith(f"{tag}-")).limit(1).count() > 0
