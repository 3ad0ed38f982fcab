"""Streaming RFQ intake: decisions, request ledger and hourly counts kept exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelens.operators import rfq
from quotelens.plans.intake import compact_ledger, decide_batch
from quotelens.policy import DEFAULT_POLICY, Policy
from quotelens.session import source_scoped_dir
from quotelens.sources import sinks
from quotelens.sources.tables import read_table, stream_table

DECISION_SCHEMA = ("message_id bigint, rfq_id string, payload_hash string, duplicate_class string, "
                   "decision_code string, calculation_version string")
COUNT_SCHEMA = "window_start timestamp, decision_code string, messages bigint, new_rfqs bigint"


def hourly_counts(decisions: DataFrame) -> DataFrame:
    """Messages and new RFQs per one-hour tumbling window of send time and decision code."""
    return (
        decisions.where(F.col("sent_at").isNotNull())
        .groupBy(F.window("sent_at", "1 hour").start.alias("window_start"), "decision_code")
        .agg(F.count(F.lit(1)).alias("messages"),
             F.count(F.when(F.col("duplicate_class") == "NEW", 1)).alias("new_rfqs"))
    )


def intake_stream(spark: SparkSession, base_dir: str, root: str, max_files: int | None = None,
                  policy: Policy = DEFAULT_POLICY):
    """Start the intake stream: the inbox arrives in order, products are static.

    Each micro-batch is decided against the stored request ledger, so a replay arriving days
    after its original is still a duplicate and no message is dropped for lateness. Decisions,
    new ledger rows and the merged hourly counts (late messages land in their own send hour)
    are published by one commit named after the epoch: a replayed epoch is skipped.
    """
    products = read_table(spark, base_dir, "products")
    inbox_stream = stream_table(spark, base_dir, "rfq_inbox", max_files)

    def process(batch: DataFrame, epoch_id: int) -> None:
        tag = f"{epoch_id:012d}"
        if sinks.is_committed(spark, root, tag):
            return
        intake = decide_batch(spark, root, batch, products, policy, keep=("sent_at",))
        decisions = rfq.batch_decisions(intake.classified)
        counts = hourly_counts(intake.classified.withColumn("decision_code", rfq.final_code()))
        previous = sinks.read_current(spark, root, "hourly_counts", COUNT_SCHEMA)
        if previous is not None:
            counts = previous.unionByName(counts).groupBy("window_start", "decision_code").agg(
                F.sum("messages").cast("bigint").alias("messages"), F.sum("new_rfqs").cast("bigint").alias("new_rfqs"))
        sinks.publish(spark, root, {"decisions": decisions, "request_ledger": intake.ledger_rows,
                                    "hourly_counts": counts.coalesce(1)}, partition_by={"request_ledger": ("bucket",)}, tag=tag)
        compact_ledger(spark, root)
        sinks.compact(spark, root, "decisions", DECISION_SCHEMA)

    return (inbox_stream.writeStream.foreachBatch(process)
            .option("checkpointLocation", f"{root}/_checkpoint"))


def run_intake_stream(spark: SparkSession, base_dir: str, root: str | None = None) -> str:
    root = root or source_scoped_dir(spark, "rfq_stream", base_dir)
    intake_stream(spark, base_dir, root).trigger(availableNow=True).start().awaitTermination()
    return root


def rfq_stream_decisions(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    root = run_intake_stream(spark, base_dir, root)
    # One row per message, also if two writers ever raced on the same folder.
    return sinks.read_all_versions(spark, root, "decisions", DECISION_SCHEMA).distinct()


def rfq_hourly_decision_counts(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    root = run_intake_stream(spark, base_dir, root)
    return sinks.read_current(spark, root, "hourly_counts", COUNT_SCHEMA)
