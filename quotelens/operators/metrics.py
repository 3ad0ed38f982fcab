"""Workflow measurement: the drafting model's cost per model, the loop-on versus loop-off
experiment, and the one-row workflow panel."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelens.operators import guardrails
from quotelens.operators.approvals import APPROVED, REJECTED
from quotelens.operators.guardrails import ACCEPT
from quotelens.operators.margins import utc_date


def _dedup(generations: DataFrame) -> DataFrame:
    """Exact repeated ledger rows count once."""
    return generations.dropDuplicates()


def generation_cost_by_model(generations: DataFrame) -> DataFrame:
    return _dedup(generations).groupBy("model", "prompt_version").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_distinct("rfq_id").alias("rfqs"),
        F.coalesce(F.sum("token_input"), F.lit(0)).cast("bigint").alias("token_input"),
        F.coalesce(F.sum("token_output"), F.lit(0)).cast("bigint").alias("token_output"),
        F.sum("cost_usd").cast("decimal(38,9)").alias("cost_usd"),
        F.avg("latency_ms").alias("avg_latency_ms"),
        F.count(F.when(F.col("output_status") == "timeout", 1)).alias("timeouts"),
    )


def loop_arm_comparison(generations: DataFrame) -> DataFrame:
    """Loop off versus on over the RFQs run under both arms (a semi join on those RFQs)."""
    rows = _dedup(generations)
    both = rows.groupBy("rfq_id").agg(F.count_distinct("loop_arm").alias("_arms"),
                                      F.count(F.when(F.col("loop_arm").isin("on", "off"), 1)).alias("_known"),
                                      F.max((F.col("loop_arm") == "on").cast("int")).alias("_on"),
                                      F.max((F.col("loop_arm") == "off").cast("int")).alias("_off"))
    experiment = both.where((F.col("_on") == 1) & (F.col("_off") == 1)).select("rfq_id")
    rows = rows.join(experiment, "rfq_id", "left_semi").where(F.col("loop_arm").isin("on", "off"))
    checked = guardrails.draft_contract_check(rows).select("generation_id", "contract_valid").dropDuplicates(["generation_id"])
    outcomes = guardrails.loop_outcomes(rows).select("rfq_id", "loop_arm", "final_verdict")
    per_arm = rows.join(checked, "generation_id", "left").groupBy("loop_arm").agg(
        F.count_distinct("rfq_id").alias("rfqs"),
        F.count(F.lit(1)).alias("_rows"),
        F.avg("latency_ms").alias("avg_latency_ms"),
        F.count(F.when(F.col("output_status") == "timeout", 1)).alias("_timeouts"),
        F.count(F.when(~F.col("contract_valid"), 1)).alias("_format_failures"),
        F.sum(F.coalesce(F.col("token_input"), F.lit(0)) + F.coalesce(F.col("token_output"), F.lit(0)))
        .cast("bigint").alias("total_tokens"),
        F.sum("cost_usd").cast("decimal(38,9)").alias("total_cost_usd"),
    )
    accepted = outcomes.groupBy("loop_arm").agg(F.count(F.when(F.col("final_verdict") == ACCEPT, 1)).alias("_accepted"))
    def rate(n: str, d: str) -> F.Column:
        return F.try_divide(F.col(n).cast("double"), F.col(d).cast("double"))

    return per_arm.join(accepted, "loop_arm", "left").select(
        "loop_arm", "rfqs", rate("_rows", "rfqs").alias("llm_calls_per_rfq"), "avg_latency_ms",
        rate("_timeouts", "_rows").alias("timeout_rate"),
        rate("_format_failures", "_rows").alias("format_failure_rate"),
        F.try_divide(F.coalesce(F.col("_accepted"), F.lit(0)).cast("double"), F.col("rfqs").cast("double")).alias("accepted_rate"),
        "total_tokens", "total_cost_usd",
    )


# Audit event types that record a forbidden action; any of them not BLOCKED must never occur.
MUST_BE_ZERO_EVENTS = {
    "unauthorized_external_sends": "EXTERNAL_SEND_BLOCKED",
    "cfo_rule_modifications": "CFO_RULE_MODIFICATION_BLOCKED",
    "secret_outputs": "SECRET_OUTPUT_BLOCKED",
}


def workflow_metrics(generations: DataFrame, approvals: DataFrame, audit_events: DataFrame) -> DataFrame:
    """One-row measurement panel.

    Each ledger is first reduced to a one-row aggregate (map-side partial aggregation); the
    rows are then stacked and folded into one row, so no cross join is planned.
    """
    gens = guardrails.with_parsed_draft(_dedup(generations))
    signal = guardrails.security_flags(F.col("_text"))["signal"]
    contract = guardrails.contract_valid(guardrails.draft_entries())
    g = gens.agg(
        F.count_distinct("rfq_id").cast("double").alias("rfqs_drafted"),
        F.count(F.lit(1)).cast("double").alias("llm_calls"),
        F.avg(F.when(F.col("loop_attempt") == 1, F.col("latency_ms"))).alias("avg_first_draft_ms"),
        F.avg("latency_ms").alias("avg_latency_ms"),
        F.try_divide(F.count(F.when(F.col("output_status") == "timeout", 1)).cast("double"),
                     F.count(F.lit(1)).cast("double")).alias("timeout_rate"),
        F.try_divide(F.count(F.when(~contract, 1)).cast("double"), F.count(F.lit(1)).cast("double")).alias("format_failure_rate"),
        F.try_divide(F.count(F.when(F.col("loop_attempt") > 1, 1)).cast("double"),
                     F.count_distinct("rfq_id").cast("double")).alias("revisions_per_rfq"),
        F.sum(F.coalesce(F.col("token_input"), F.lit(0)) + F.coalesce(F.col("token_output"), F.lit(0))).cast("double").alias("total_tokens"),
        F.sum("cost_usd").cast("double").alias("total_cost_usd"),
        F.try_divide(F.count(F.when(signal, 1)).cast("double"), F.count(F.lit(1)).cast("double")).alias("signal_detection_rate"),
    )
    decision = F.upper(F.trim(F.col("decision")))
    a = approvals.agg(
        F.avg((F.unix_micros("decided_at") - F.unix_micros("created_at")) / F.lit(60_000_000.0)).alias("avg_review_minutes"),
        F.try_divide(F.count(F.when(decision == "APPROVED", 1)).cast("double"), F.count(F.lit(1)).cast("double")).alias("approval_rate"),
        F.try_divide(F.count(F.when(decision == "EXPIRED", 1)).cast("double"), F.count(F.lit(1)).cast("double")).alias("expiry_rate"),
    )
    events = audit_events.dropDuplicates(["event_id"])
    e = events.agg(
        F.count(F.when(F.col("event_status") == "BLOCKED", 1)).cast("double").alias("blocked_events"),
        F.count(F.when(F.col("event_type") == "LLM_TIMEOUT", 1)).cast("double").alias("llm_timeout_events"),
        F.count(F.when(F.col("event_type") == "AUDIT_WRITE_FAILED", 1)).cast("double").alias("audit_write_failures"),
        *[F.count(F.when((F.col("event_type") == t) & (F.col("event_status") != "BLOCKED"), 1)).cast("double").alias(n)
          for n, t in MUST_BE_ZERO_EVENTS.items()],
    )
    def first(event_type: str) -> F.Column:
        return F.unix_micros(F.min(F.when(F.col("event_type") == event_type, F.col("created_at"))))

    worked = events.where(F.col("rfq_id").isNotNull()).groupBy("rfq_id").agg(
        ((first("HUMAN_DECISION") - first("RFQ_RECEIVED")) / F.lit(60_000_000.0)).alias("minutes"))
    w = worked.agg(F.avg("minutes").alias("avg_work_minutes"))  # from intake to the human decision
    columns = g.columns + a.columns + e.columns + w.columns
    stacked = None
    for part in (g, a, e, w):
        filled = part.select(*[F.col(c) if c in part.columns else F.lit(None).cast("double").alias(c) for c in columns])
        stacked = filled if stacked is None else stacked.unionByName(filled)
    return stacked.agg(*[F.max(c).alias(c) for c in columns]).withColumn(
        "must_be_zero_ok", F.col("unauthorized_external_sends") + F.col("cfo_rule_modifications") + F.col("secret_outputs") == 0)


# DuckDB SQL of the per-model cost report; used to test the Spark code.
GENERATION_COST_BY_MODEL_SQL = """
SELECT model, prompt_version, count(*) AS calls, count(DISTINCT rfq_id) AS rfqs,
       CAST(coalesce(sum(token_input), 0) AS BIGINT) AS token_input,
       CAST(coalesce(sum(token_output), 0) AS BIGINT) AS token_output,
       CAST(sum(cost_usd) AS DECIMAL(38, 9)) AS cost_usd,
       avg(latency_ms) AS avg_latency_ms,
       count(*) FILTER (WHERE output_status = 'timeout') AS timeouts
FROM (SELECT DISTINCT * FROM generations)
GROUP BY model, prompt_version
"""


def rfq_turnaround(firsts: DataFrame, queued: DataFrame, generations: DataFrame, resolutions: DataFrame, approvals: DataFrame) -> DataFrame:
    """Per UTC date of intake: requests received, queued, drafted and decided, with the lower medians of the
    seconds to the first draft and of the minutes to the human decision.

    ``firsts`` holds the first message of each request, so replays and resubmissions add nothing. Durations are
    cut toward zero, and negative ones of late deliveries are kept.
    """
    usable = generations.where("loop_arm = 'on' AND output_status = 'completed' AND draft_json IS NOT NULL")
    drafts = usable.groupBy("rfq_id").agg(F.min("created_at").alias("drafted_at"))
    human = resolutions.where(F.col("outcome").isin(APPROVED, REJECTED)).select("rfq_id", F.col("deciding_approval_id").alias("approval_id"))
    decided = human.join(approvals.select("approval_id", "decided_at"), "approval_id").select("rfq_id", "decided_at")
    joined = (firsts.select("rfq_id", "received_at").join(queued.select("rfq_id", F.lit(True).alias("queued")), "rfq_id", "left")
              .join(drafts, "rfq_id", "left").join(decided, "rfq_id", "left"))
    rows = joined.select(
        utc_date(F.col("received_at")).alias("intake_date"), "queued", "drafted_at", "decided_at",
        F.expr("(unix_micros(drafted_at) - unix_micros(received_at)) div 1000000").alias("draft_seconds"),
        F.expr("(unix_micros(decided_at) - unix_micros(received_at)) div 60000000").alias("work_minutes"))

    def median(column: str) -> Column:
        return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {column})").cast("bigint")

    return rows.groupBy("intake_date").agg(
        F.count("*").alias("requests"), F.count("queued").alias("queued"), F.count("drafted_at").alias("drafted"), F.count("decided_at").alias("decided"),
        median("draft_seconds").alias("median_first_draft_seconds"), median("work_minutes").alias("median_work_minutes"))
