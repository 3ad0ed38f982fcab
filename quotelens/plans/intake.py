"""RFQ intake jobs: validate, identify, deduplicate, price and decide delivered requests."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelens.operators import margins, rfq
from quotelens.plans.analytics import quote_fact
from quotelens.policy import DEFAULT_POLICY, Policy
from quotelens.session import source_scoped_dir
from quotelens.sources import sinks
from quotelens.sources.intermediate import written_once
from quotelens.sources.tables import read_table

LEDGER_SCHEMA = ("rfq_id string, message_id bigint, payload string, payload_hash string, "
                 "request_status string, workflow_execution_id string, calculation_version string, "
                 "received_at timestamp, bucket int")
LEDGER_BUCKETS = 32
_LEDGER_INPUTS = ("received_at", "workflow_execution_id", "payload")


def rfq_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    return rfq.validate_rfqs(read_table(spark, base_dir, "rfq_inbox"))


def rfq_identity(spark: SparkSession, base_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return rfq.rfq_identity(read_table(spark, base_dir, "rfq_inbox"), policy)


def _classified(spark: SparkSession, base_dir: str) -> DataFrame:
    requests = rfq.identified_requests(read_table(spark, base_dir, "rfq_inbox"), keep=("received_at",))
    return rfq.classify_duplicates(requests.withColumn("decision_code", F.lit(None).cast("string")))


def rfq_duplicate_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    return _classified(spark, base_dir).where("is_valid").select(
        "message_id", "rfq_id", "payload_hash", "duplicate_class", "first_message_id")


def rfq_pricing(spark: SparkSession, base_dir: str) -> DataFrame:
    inbox = read_table(spark, base_dir, "rfq_inbox")
    return rfq.price_rfqs(rfq.validate_rfqs(inbox), read_table(spark, base_dir, "products"))


def rfq_decisions(spark: SparkSession, base_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    inbox = read_table(spark, base_dir, "rfq_inbox")
    decided = rfq.decide_rfqs(rfq.validate_rfqs(inbox, policy), read_table(spark, base_dir, "products"), policy)
    return decided.select("message_id", "rfq_id", "decision_code", F.lit(policy.calculation_version).alias("calculation_version"))


def ledger_bucket(rfq_id: Column) -> Column:
    """The partition of the request ledger that holds an RFQ."""
    return F.pmod(F.xxhash64(rfq_id), F.lit(LEDGER_BUCKETS)).cast("int")


def stored_requests(spark: SparkSession, root: str, requests: DataFrame) -> DataFrame | None:
    """Ledger rows that may share an rfq_id with ``requests``, from the partitions of these ids alone."""
    ledger = sinks.read_all_versions(spark, root, "request_ledger", LEDGER_SCHEMA, partitioned=True)
    if ledger is None:
        return None
    buckets = requests.where("is_valid").select(ledger_bucket(F.col("rfq_id")).alias("b")).distinct().collect()  # at most LEDGER_BUCKETS rows
    return ledger.where(F.col("bucket").isin([r.b for r in buckets]))


class Intake(NamedTuple):
    """One decided batch of deliveries: its messages with their classes, and rows new to the ledger."""

    classified: DataFrame
    ledger_rows: DataFrame


def decide_batch(spark: SparkSession, root: str, inbox: DataFrame, products: DataFrame,
                 policy: Policy = DEFAULT_POLICY, keep: tuple[str, ...] = ()) -> Intake:
    """Decide a batch of deliveries against the request ledger under ``root``."""
    requests = written_once(rfq.decided_requests(inbox, products, policy, (*_LEDGER_INPUTS, *keep)), "decided-requests")
    classified = rfq.classify_duplicates(requests, stored_requests(spark, root, requests))
    new = classified.where((F.col("duplicate_class") == rfq.NEW) & ~F.col("first_stored"))
    rows = new.select("rfq_id", "message_id", "payload", "payload_hash", F.col("decision_code").alias("request_status"),
                      "workflow_execution_id", "calculation_version", "received_at", ledger_bucket(F.col("rfq_id")).alias("bucket"))
    return Intake(classified, rows.hint("rebalance", "bucket"))


def compact_ledger(spark: SparkSession, root: str) -> None:
    sinks.compact(spark, root, "request_ledger", LEDGER_SCHEMA, partition_by=("bucket",))


def rfq_batch_decisions(spark: SparkSession, base_dir: str, root: str | None = None,
                        policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Decide every delivered request and keep one request-ledger row per rfq_id.

    Stored first deliveries outrank the batch, so a rerun over the same or overlapping
    messages classifies them the same way, adds no ledger row and changes no decision.
    """
    root = root or source_scoped_dir(spark, "rfq_intake", base_dir)
    intake = decide_batch(spark, root, read_table(spark, base_dir, "rfq_inbox"), read_table(spark, base_dir, "products"), policy)
    sinks.publish(spark, root, {"request_ledger": intake.ledger_rows, "decisions": rfq.batch_decisions(intake.classified)},
                  partition_by={"request_ledger": ("bucket",)})
    compact_ledger(spark, root)
    return sinks.read_current(spark, root, "decisions")


def request_ledger(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame | None:
    root = root or source_scoped_dir(spark, "rfq_intake", base_dir)
    return sinks.read_all_versions(spark, root, "request_ledger", LEDGER_SCHEMA, partitioned=True)


def late_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    return rfq.late_arrivals(read_table(spark, base_dir, "rfq_inbox"))


def proposed_price_check(spark: SparkSession, base_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return margins.check_proposed_prices(
        quote_fact(spark, base_dir, policy).select(
            "quote_id", "raw_material_cost_usd", "spot_material_surcharge_pct", "estimated_labor_hours",
            "labor_rate_hourly_usd", "requested_quantity", "cfo_target_gross_margin_pct",
            "quoted_price_usd"),
        policy)


def customer_resubmissions(spark: SparkSession, base_dir: str) -> DataFrame:
    return rfq.customer_resubmissions(_classified(spark, base_dir))
