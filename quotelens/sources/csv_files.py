"""Raw CSV exports on a filesystem: load them under the declared schema, and compare row
counts before and after a load."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelens.sources.landing import FIELDS


def load_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read CSV files of ``table`` ("products" or "quotes") under the declared schema, one
    header row per file, quoted fields with commas allowed.

    The read fails on the first value that does not parse (FAILFAST), and the caller writes
    the result somewhere new before replacing anything: a count alone does not parse every
    column, a write does.
    """
    schema = ", ".join(f"{name} {kind}" for name, kind in FIELDS[table])
    return (spark.read.schema(schema)
            .options(header=True, mode="FAILFAST", escape='"', timestampFormat="yyyy-MM-dd HH:mm:ss")
            .csv(path))


def verify_row_counts(tables: dict[str, DataFrame], expected: dict[str, int | None]) -> DataFrame:
    """One row per table: its row count, the expected count and whether they agree.

    Each table is counted by one aggregation; the small per-table rows are stacked.
    """
    rows = [
        df.agg(F.count(F.lit(1)).alias("actual_rows")).select(
            F.lit(name).alias("table_name"), "actual_rows",
            F.lit(expected.get(name)).cast("bigint").alias("expected_rows"))
        for name, df in tables.items()
    ]
    stacked = reduce(lambda a, b: a.unionByName(b), rows)
    return stacked.withColumn("matches", F.coalesce(F.col("actual_rows") == F.col("expected_rows"), F.lit(False)))
