"""Declared schemas of every input table, as Spark DDL strings.

Tables are always read under these schemas; nothing is inferred, so a column that drifts in
type fails the read instead of silently changing a result.
"""

from __future__ import annotations

PRODUCTS = (
    "product_id STRING, product_name STRING, category STRING, base_material STRING, "
    "raw_material_cost_usd DOUBLE, estimated_labor_hours DOUBLE, labor_rate_hourly_usd DOUBLE, "
    "cfo_target_gross_margin_pct DOUBLE"
)

QUOTES = (
    "quote_id STRING, created_at TIMESTAMP, customer_name STRING, product_id STRING, "
    "requested_quantity BIGINT, spot_material_surcharge_pct DOUBLE, quote_lead_time_days DOUBLE, "
    "created_by STRING, quoted_price_usd DOUBLE, is_margin_violated BOOLEAN, status STRING"
)

RFQ_INBOX = (
    "message_id BIGINT, sent_at TIMESTAMP, received_at TIMESTAMP, delivery_attempt INT, "
    "workflow_execution_id STRING, payload STRING"
)

GENERATIONS = (
    "generation_id STRING, rfq_id STRING, loop_attempt BIGINT, loop_arm STRING, "
    "prompt_version STRING, model STRING, input_classification STRING, draft_json STRING, "
    "output_status STRING, token_input BIGINT, token_output BIGINT, cost_usd DECIMAL(38,9), "
    "latency_ms BIGINT, stop_reason STRING, created_at TIMESTAMP"
)

APPROVALS = (
    "approval_id STRING, rfq_id STRING, quote_id STRING, payload_hash STRING, "
    "calculation_version STRING, prompt_version STRING, approver_id STRING, decision STRING, "
    "reason STRING, approval_expires_at TIMESTAMP, decided_at TIMESTAMP, created_at TIMESTAMP"
)

AUDIT_EVENTS = (
    "event_id STRING, rfq_id STRING, quote_id STRING, workflow_execution_id STRING, "
    "trace_id STRING, event_type STRING, event_status STRING, event_hash STRING, "
    "actor_type STRING, actor_id STRING, reason STRING, created_at TIMESTAMP"
)

SPANS = (
    "trace_id STRING, span_id STRING, parent_span_id STRING, name STRING, kind INT, "
    "start_ns BIGINT, end_ns BIGINT, status_code INT, rfq_id STRING, calculation_version STRING, "
    "llm_attempt BIGINT, latency_ms BIGINT, input_hash STRING, output_hash STRING, "
    "attributes_json STRING"
)

LANDED_FILES = (
    "path STRING, batch_id STRING, modified_at TIMESTAMP, length BIGINT, content BINARY"
)

MANIFEST_LINES = "batch_id STRING, line_no BIGINT, line STRING"

TABLES: dict[str, str] = {
    "products": PRODUCTS,
    "quotes": QUOTES,
    "rfq_inbox": RFQ_INBOX,
    "generations": GENERATIONS,
    "approvals": APPROVALS,
    "audit_events": AUDIT_EVENTS,
    "spans": SPANS,
    "landed_files": LANDED_FILES,
    "manifest_lines": MANIFEST_LINES,
}

# NOT NULL columns of the append-only ledgers.
LEDGER_REQUIRED: dict[str, tuple[str, ...]] = {
    "generations": (
        "generation_id", "rfq_id", "prompt_version", "model", "input_classification",
        "output_status", "loop_attempt", "created_at",
    ),
    "approvals": (
        "approval_id", "rfq_id", "quote_id", "payload_hash", "calculation_version", "decision",
        "approval_expires_at", "created_at",
    ),
    "audit_events": ("event_id", "event_type", "event_status", "actor_type", "created_at"),
}
