"""Append-only, day-partitioned ledgers with NOT NULL enforcement and a quarantine."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelens.operators.margins import utc_date
from quotelens.session import source_scoped_dir
from quotelens.sources import sinks
from quotelens.sources.schemas import LEDGER_REQUIRED
from quotelens.sources.tables import read_table


def split_required(df: DataFrame, required: tuple[str, ...]) -> tuple[DataFrame, DataFrame]:
    """(rows with every required column set, rows missing one)."""
    ok = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in required])
    flagged = df.withColumn("_ok", ok)
    return flagged.where("_ok").drop("_ok"), flagged.where(~F.col("_ok")).drop("_ok")


def ledger_append(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Append generations, approvals and audit events to their ledgers.

    Rows are appended as given (exact repeats included, types unchanged), partitioned by the
    UTC day of ``created_at``; rows missing a NOT NULL column go to a quarantine table with
    the ledger name. Every run writes new files only, never rewriting an earlier partition,
    and all six outputs become visible together with one commit record.
    """
    root = root or source_scoped_dir(spark, "ledgers", base_dir)
    version = sinks.new_version()
    counts = []
    for ledger, required in LEDGER_REQUIRED.items():
        rows = read_table(spark, base_dir, ledger)
        good, bad = split_required(rows, required)
        # Rebalance by day: each day's rows meet in few tasks (one file per day and task), and
        # adaptive execution splits a day that holds a large share of the rows.
        dated = good.withColumn("created_date", utc_date(F.col("created_at"))).hint("rebalance", "created_date")
        sinks.write_version(dated, root, ledger, version, partition_by=("created_date",))
        sinks.write_version(bad.select(F.lit(ledger).alias("ledger"), F.to_json(F.struct(*rows.columns)).alias("row_json"),
                                       F.current_timestamp().alias("quarantined_at")),
                            root, f"{ledger}_quarantine", version)
        counts.append(rows.agg(
            F.count(F.when(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in required]), 1)).alias("appended_rows"),
            F.count(F.when(~reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in required]), 1)).alias("quarantined_rows"),
            F.count_distinct(F.when(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in required]),
                                    utc_date(F.col("created_at")))).alias("days"),
        ).select(F.lit(ledger).alias("ledger"), "appended_rows", "quarantined_rows", "days"))
    sinks.commit(spark, root, {name: version for ledger in LEDGER_REQUIRED for name in (ledger, f"{ledger}_quarantine")})
    return reduce(lambda a, b: a.unionByName(b), counts)
