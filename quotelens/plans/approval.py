"""Human-approval jobs: reviewer queue, resolution, revalidation, final states, approval rates
and the all-or-nothing decision commit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelens.operators import approvals as gate
from quotelens.operators import guardrails, metrics, rfq, telemetry
from quotelens.policy import DEFAULT_POLICY, Policy
from quotelens.session import source_scoped_dir
from quotelens.sources import sinks
from quotelens.sources.intermediate import written_once
from quotelens.sources.tables import read_table, read_written

COMMITTED_CALCULATION_SCHEMA = f"{gate.CALCULATION_SCHEMA}, outcome string, calculated_at timestamp"


def draft_verdict_rows(generations: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    parsed = guardrails.with_parsed_draft(generations)
    return parsed.withColumn("verdict", guardrails.verdict(guardrails.draft_entries(), F.col("loop_attempt"), policy))


def decided_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return rfq.decided_requests(read_table(spark, base_dir, "rfq_inbox"), read_table(spark, base_dir, "products"))


def build_queue(queued: DataFrame, generations: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The reviewer's queue of ``operators.approvals.queued_requests``, with their accepted drafts."""
    return gate.approval_queue(queued, gate.accepted_drafts(draft_verdict_rows(generations, policy)), policy)


def approval_queue(spark: SparkSession, base_dir: str) -> DataFrame:
    return build_queue(gate.queued_requests(decided_requests(spark, base_dir)), read_table(spark, base_dir, "generations"))


def approval_resolution(spark: SparkSession, base_dir: str, as_of=gate.DEFAULT_AS_OF) -> DataFrame:
    return gate.resolve_approvals(approval_queue(spark, base_dir), read_table(spark, base_dir, "approvals"), as_of)


def approval_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    return gate.approval_rates(read_table(spark, base_dir, "approvals"))


def queue_calculations(spark: SparkSession, queued: DataFrame, root: str) -> DataFrame:
    """Store the calculation of each quote that is queued for the first time; returns all stored ones.

    A stored calculation is never replaced, so later changes of the product master show as drift.
    """
    path = f"{root}/calculations"
    known = read_written(spark, path, gate.CALCULATION_SCHEMA)
    queued.select(*gate.CALCULATION_COLUMNS).join(known.select("rfq_id"), "rfq_id", "left_anti").write.mode("append").parquet(path)
    return read_written(spark, path, gate.CALCULATION_SCHEMA)


def quote_revalidation(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Queue the quotes of new requests, then recheck all queued quotes against the product master."""
    root = root or source_scoped_dir(spark, "quote_calculations", base_dir)
    calculations = queue_calculations(spark, gate.queued_requests(decided_requests(spark, base_dir)), root)
    return gate.revalidate_quotes(read_table(spark, base_dir, "approvals"), calculations, read_table(spark, base_dir, "products"))


def rfq_final_states(spark: SparkSession, base_dir: str, as_of=gate.DEFAULT_AS_OF) -> DataFrame:
    requests = written_once(decided_requests(spark, base_dir), "decided-requests")
    generations = read_table(spark, base_dir, "generations")
    queue = build_queue(gate.queued_requests(requests), generations)
    resolutions = gate.resolve_approvals(queue, read_table(spark, base_dir, "approvals"), as_of)
    outcomes = guardrails.loop_outcomes(generations)
    incomplete = telemetry.incomplete_traces(read_table(spark, base_dir, "spans"), generations)
    decisions = rfq.batch_decisions(rfq.classify_duplicates(requests))
    return gate.final_states(decisions, outcomes, resolutions, incomplete)


def committed_calculations(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """The calculations that ``decision_commit`` stored for this input; none before its first commit."""
    root = root or source_scoped_dir(spark, "decision_commit", base_dir)
    stored = sinks.read_all_versions(spark, root, "ops_quote_calculations", COMMITTED_CALCULATION_SCHEMA)
    return spark.createDataFrame([], COMMITTED_CALCULATION_SCHEMA) if stored is None else stored


def approved_quote_drift(spark: SparkSession, base_dir: str, products: DataFrame, root: str | None = None) -> DataFrame:
    """Recheck the approved quotes of this input against ``products``, the current master.

    Newly decided quotes are committed first, so their calculations count too.
    """
    decision_commit(spark, base_dir, root)
    return gate.approved_quote_drift(committed_calculations(spark, base_dir, root), products)


def decision_commit(spark: SparkSession, base_dir: str, root: str | None = None,
                    as_of=gate.DEFAULT_AS_OF) -> DataFrame:
    """Write calculation, decision, approval and audit records of newly decided quotes in one
    commit; expired quotes get an audit record only. RFQ ids already committed are skipped, so
    reruns and runs after a failure leave every decided RFQ committed exactly once."""
    root = root or source_scoped_dir(spark, "decision_commit", base_dir)
    queue = written_once(gate.queued_requests(decided_requests(spark, base_dir)), "queued-requests")
    approvals = read_table(spark, base_dir, "approvals")
    reviewed = build_queue(queue, read_table(spark, base_dir, "generations"))
    resolved = written_once(gate.resolve_approvals(reviewed, approvals, as_of), "resolved-approvals")
    decision_schema = ("decision_id string, rfq_id string, quote_id string, decision_code string, "
                       "outcome string, deciding_approval_id string, calculation_version string, "
                       "created_at timestamp")
    audit_schema = ("event_id string, rfq_id string, quote_id string, event_type string, "
                    "event_status string, actor_type string, reason string, created_at timestamp")
    committed = sinks.read_all_versions(spark, root, "ops_quote_decisions", decision_schema)
    audited = sinks.read_all_versions(spark, root, "ops_workflow_audit_log", audit_schema)

    final = resolved.where(F.col("outcome").isin(gate.APPROVED, gate.REJECTED)).select("rfq_id", "outcome", "deciding_approval_id").join(
        queue.select(*gate.CALCULATION_COLUMNS), "rfq_id")
    if committed is not None:
        final = final.join(committed.select("rfq_id"), "rfq_id", "left_anti")
    now = F.current_timestamp()
    calculations = final.select(*gate.CALCULATION_COLUMNS, "outcome", now.alias("calculated_at"))
    decision_rows = final.select(
        F.sha2(F.concat_ws("|", "rfq_id", "quote_id", "outcome"), 256).alias("decision_id"),
        "rfq_id", "quote_id", "decision_code", "outcome", "deciding_approval_id", "calculation_version",
        now.alias("created_at"))
    approval_rows = final.select("deciding_approval_id", "rfq_id").join(
        approvals.withColumnRenamed("approval_id", "deciding_approval_id").drop("rfq_id"), "deciding_approval_id")
    expired = resolved.where(F.col("outcome") == gate.EXPIRED).join(queue.select("rfq_id", "quote_id"), "rfq_id")
    audit_rows = final.select("rfq_id", "quote_id", F.lit("QUOTE_PERSISTED").alias("event_type")).unionByName(
        expired.select("rfq_id", "quote_id", F.lit("APPROVAL_EXPIRED").alias("event_type")))
    if audited is not None:
        audit_rows = audit_rows.join(audited.select("rfq_id", "event_type"), ["rfq_id", "event_type"], "left_anti")
    audit_rows = audit_rows.select(
        F.sha2(F.concat_ws("|", "rfq_id", "event_type"), 256).alias("event_id"), "rfq_id", "quote_id",
        "event_type", F.lit("SUCCESS").alias("event_status"), F.lit("system").alias("actor_type"),
        F.lit(None).cast("string").alias("reason"), now.alias("created_at"))
    # A rerun with nothing newly decided or expired publishes nothing.
    if not (final.isEmpty() and audit_rows.isEmpty()):
        sinks.publish(spark, root, {
            "ops_quote_calculations": calculations,
            "ops_quote_decisions": decision_rows,
            "ops_human_approvals": approval_rows,
            "ops_workflow_audit_log": audit_rows,
        })
    sinks.compact(spark, root, "ops_quote_decisions", decision_schema)
    sinks.compact(spark, root, "ops_workflow_audit_log", audit_schema)
    stored = sinks.read_all_versions(spark, root, "ops_quote_decisions", decision_schema)
    if stored is None:
        stored = spark.createDataFrame([], decision_schema)
    # One row per committed RFQ, also if two writers ever raced on the same folder.
    return stored.select("rfq_id", "quote_id", "decision_code", "outcome", "deciding_approval_id").distinct()


def approver_workload(spark: SparkSession, base_dir: str) -> DataFrame:
    return gate.approver_workload(read_table(spark, base_dir, "approvals"))


def rfq_turnaround(spark: SparkSession, base_dir: str, as_of=gate.DEFAULT_AS_OF) -> DataFrame:
    firsts = written_once(rfq.first_requests(decided_requests(spark, base_dir)), "first-requests")
    queued = gate.queued_requests(firsts)
    generations, approvals = read_table(spark, base_dir, "generations"), read_table(spark, base_dir, "approvals")
    resolutions = gate.resolve_approvals(build_queue(queued, generations), approvals, as_of)
    return metrics.rfq_turnaround(firsts, queued, generations, resolutions, approvals)
