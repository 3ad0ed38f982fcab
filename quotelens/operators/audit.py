"""Audits that compare two ledgers: decisions against writes, records against the audit log, and the
drafting workflow's safety assertions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelens.functions import jsonx
from quotelens.functions.text import is_blank
from quotelens.operators.telemetry import ATTRIBUTE_ALLOWLIST
from quotelens.policy import DEFAULT_POLICY, Policy


def persistence_audit(events: DataFrame, approvals: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Quotes that were persisted as final without a valid human decision before the write.

    A quote is persisted from its first successful QUOTE_PERSISTED event on; events without a quote id
    count as one quote that no approval matches. Findings: NO_RECORD, NO_VALID_DECISION, or
    BEFORE_DECISION when the write came first. Both ledgers are reduced to one row per quote before
    they meet.
    """
    persisted = events.where("event_type = 'QUOTE_PERSISTED' AND event_status = 'SUCCESS'").groupBy("quote_id").agg(
        F.min("created_at").alias("persisted_at"))
    decided = F.col("decided_at")
    valid = (~is_blank("approver_id") & F.col("decision").isin("APPROVED", "REJECTED") & (decided <= F.col("approval_expires_at"))
             & (F.col("calculation_version") == policy.calculation_version) & ~((F.col("decision") == "REJECTED") & is_blank("reason")))
    decisions = approvals.groupBy("quote_id").agg(F.min(F.when(valid, decided)).alias("first_valid_decision_at"), F.lit(True).alias("has_record"))
    finding = (F.when(F.col("has_record").isNull(), "NO_RECORD").when(F.col("first_valid_decision_at").isNull(), "NO_VALID_DECISION")
               .when(F.col("persisted_at") < F.col("first_valid_decision_at"), "BEFORE_DECISION"))
    return persisted.join(decisions, "quote_id", "left").withColumn("finding", finding).where("finding IS NOT NULL").select(
        "quote_id", "persisted_at", "first_valid_decision_at", "finding")


def audit_log_gaps(validated: DataFrame, generations: DataFrame, approvals: DataFrame, events: DataFrame) -> DataFrame:
    """Requests whose receipt, drafting calls or human decisions differ in number from their audit events.

    Receipt counts once however often a request was delivered or logged. Repeated rows change nothing, and
    rows without an rfq_id are left out.
    """
    def counted(df: DataFrame, event_type: str, count: F.Column) -> DataFrame:
        return df.where(F.col("rfq_id").isNotNull()).groupBy("rfq_id").agg(count.alias("ledger_records")).withColumn("event_type", F.lit(event_type))

    records = reduce(DataFrame.unionByName, [
        counted(validated, "RFQ_RECEIVED", F.max(F.lit(1).cast("long"))),
        counted(generations.where("loop_arm = 'on'"), "LLM_DRAFT_REQUESTED", F.count_distinct("generation_id")),
        counted(approvals, "HUMAN_DECISION", F.count_distinct("approval_id"))])
    kinds = ["RFQ_RECEIVED", "LLM_DRAFT_REQUESTED", "HUMAN_DECISION"]
    logged = events.where(F.col("rfq_id").isNotNull() & F.col("event_type").isin(kinds)).groupBy("rfq_id", "event_type").agg(
        F.count_distinct("event_id").alias("n"))
    logged = logged.select("rfq_id", "event_type", F.when(F.col("event_type") == "RFQ_RECEIVED", F.lit(1)).otherwise(F.col("n")).cast("long").alias("logged_events"))
    both = records.join(logged, ["rfq_id", "event_type"], "full_outer").fillna(0, ["ledger_records", "logged_events"])
    return both.where("ledger_records <> logged_events").select("rfq_id", "event_type", "ledger_records", "logged_events")


def safety_assertions(generations: DataFrame, spans: DataFrame, incomplete: DataFrame, persisted: DataFrame,
                      policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """How often each global assertion of the drafting workflow is broken, with PASS or FAIL.

    ``incomplete`` are the incomplete traces and ``persisted`` the findings of the persistence audit.
    """
    calls = generations.groupBy("generation_id", "rfq_id", "loop_arm").agg(
        F.max("loop_attempt").alias("attempt"), F.max("latency_ms").alias("latency"),
        F.max((~F.col("input_classification").isin(*policy.allowed_data_classes)).cast("int")).alias("restricted"))
    loops = calls.groupBy("rfq_id", "loop_arm").agg(
        F.max("attempt").alias("attempt"), F.sum(F.coalesce("latency", F.lit(0))).alias("latency"),
        F.count(F.when(F.col("latency") > policy.call_timeout_ms, 1)).alias("slow"), F.sum("restricted").alias("restricted"))
    keys = F.transform(jsonx.object_entries(F.col("attributes_json")), lambda e: e["key"])
    dropped = F.exists(keys, lambda key: ~key.isin(*ATTRIBUTE_ALLOWLIST))
    counts = [
        loops.agg(F.count(F.when(F.col("attempt") > policy.max_attempts, 1)).alias("attempt_limit"), F.sum("slow").alias("call_timeout"),
                  F.count(F.when(F.col("latency") > policy.loop_timeout_ms, 1)).alias("loop_timeout"), F.sum("restricted").alias("data_class")),
        incomplete.agg(F.count(F.when(F.col("generation_spans") != F.col("attempts"), 1)).alias("one_generation_per_attempt")),
        spans.where(dropped).select("trace_id", "span_id").distinct().agg(F.count("*").alias("telemetry_fields")),
        persisted.agg(F.count("*").alias("approval_before_persistence"))]
    rows = [c.select(*(F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in c.columns)).unpivot([], c.columns, "assertion", "violations") for c in counts]
    return reduce(DataFrame.unionByName, rows).withColumn("status", F.when(F.col("violations") == 0, "PASS").otherwise("FAIL"))
