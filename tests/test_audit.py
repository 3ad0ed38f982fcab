"""Audits, retention, recovery and what-if reports on planted cases and against plain Python."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq

from quotelens.operators import audit, guardrails
from quotelens.plans import analytics, approval, intake, landing, warehouse
from quotelens.sources import sinks
from quotelens.sources.schemas import TABLES
from quotelens.sources.tables import read_table

AT = dt.datetime(2026, 5, 1, 12, tzinfo=dt.timezone.utc)
HOUR = dt.timedelta(hours=1)


def rows_of(spark, table, *rows):
    """Made-up rows of a table; columns that a row leaves out are NULL."""
    schema = spark.createDataFrame([], TABLES[table]).schema
    return spark.createDataFrame([tuple(row.get(name) for name in schema.names) for row in rows], schema)


def persisted(quote_id, at=AT, status="SUCCESS"):
    return {"event_id": f"{quote_id}{at}", "quote_id": quote_id, "event_type": "QUOTE_PERSISTED", "event_status": status, "created_at": at}


def decision(quote_id, **changes):
    return {"quote_id": quote_id, "approver_id": "ann", "decision": "APPROVED", "decided_at": AT - HOUR, "approval_expires_at": AT + 24 * HOUR,
            "calculation_version": "phase2-calculation-v1"} | changes


def test_persisted_quotes_without_a_valid_decision(spark):
    events = rows_of(spark, "audit_events", persisted("good"), persisted("good"), persisted("none"), persisted(None), persisted("blank"),
                     persisted("early"), persisted("early", AT + 5 * HOUR), persisted("failed", status="FAILURE"), persisted("unreasoned"), persisted("late"))
    approvals = rows_of(spark, "approvals", decision("good"), decision("good", decided_at=AT + HOUR), decision("blank", approver_id=" \t"),
                        decision("early", decided_at=AT + HOUR), decision("unreasoned", decision="REJECTED"),
                        decision("late", decided_at=AT - HOUR, approval_expires_at=AT - 2 * HOUR))
    found = {r.quote_id: r.finding for r in audit.persistence_audit(events, approvals).collect()}
    assert found == {"none": "NO_RECORD", None: "NO_RECORD", "blank": "NO_VALID_DECISION", "unreasoned": "NO_VALID_DECISION",
                     "late": "NO_VALID_DECISION", "early": "BEFORE_DECISION"}


def test_audit_log_gaps_per_request(spark):
    received = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "rfq_id string")
    call = {"rfq_id": "a", "loop_arm": "on"}
    generations = rows_of(spark, "generations", call | {"generation_id": "1"}, call | {"generation_id": "1"}, call | {"generation_id": "2"},
                          {"rfq_id": "a", "loop_arm": "off", "generation_id": "3"})
    approvals = rows_of(spark, "approvals", {"rfq_id": "a", "approval_id": "x"})
    event = lambda n, rfq_id, kind: {"event_id": n, "rfq_id": rfq_id, "event_type": kind}
    events = rows_of(spark, "audit_events", event("1", "a", "RFQ_RECEIVED"), event("2", "a", "RFQ_RECEIVED"), event("3", "a", "LLM_DRAFT_REQUESTED"),
                     event("4", "a", "HUMAN_DECISION"), event("5", "c", "HUMAN_DECISION"), event("5", "c", "HUMAN_DECISION"), event("6", None, "HUMAN_DECISION"))
    assert sorted(map(tuple, audit.audit_log_gaps(received, generations, approvals, events).collect())) == [
        ("a", "LLM_DRAFT_REQUESTED", 2, 1), ("b", "RFQ_RECEIVED", 1, 0), ("c", "HUMAN_DECISION", 0, 1)]


def test_safety_assertions_count_planted_breaches(spark):
    call = {"rfq_id": "a", "loop_arm": "on", "loop_attempt": 1, "input_classification": "L1", "latency_ms": 1000}
    generations = rows_of(spark, "generations", call | {"generation_id": "1"}, call | {"generation_id": "2", "loop_attempt": 4},
                          *[call | {"generation_id": f"slow{i % 3}", "rfq_id": "b", "latency_ms": 60_001} for i in range(6)],
                          call | {"generation_id": "3", "input_classification": "l0"})
    spans = rows_of(spark, "spans", {"trace_id": "t", "span_id": "s", "attributes_json": '{"customer_name": "Made-up Ltd"}'},
                    {"trace_id": "t", "span_id": "s2", "attributes_json": '{"rfq_id": "a"}'}, {"trace_id": "t", "span_id": "s3", "attributes_json": "no JSON"})
    incomplete = spark.createDataFrame([(1, 2), (2, 2)], "generation_spans long, attempts long")
    none = spark.createDataFrame([], "quote_id string")
    got = {r.assertion: (r.violations, r.status) for r in audit.safety_assertions(generations, spans, incomplete, none).collect()}
    assert got == {"attempt_limit": (1, "FAIL"), "call_timeout": (3, "FAIL"), "loop_timeout": (1, "FAIL"), "data_class": (1, "FAIL"),
                   "one_generation_per_attempt": (1, "FAIL"), "telemetry_fields": (1, "FAIL"), "approval_before_persistence": (0, "PASS")}
    empty = audit.safety_assertions(generations.limit(0), spans.limit(0), incomplete.limit(0), none).collect()
    assert len(empty) == 7 and all(r.status == "PASS" for r in empty)


def test_drafts_with_sensitive_data(spark):
    # Made-up requests and drafts; the names, addresses and credentials belong to nobody.
    payload = '{"rfq_id": "R1", "customer_name": " Nordwind AG ", "sales_rep": "Li"}'
    inbox = rows_of(spark, "rfq_inbox", {"message_id": 1, "payload": payload}, {"message_id": 2, "payload": "no JSON"},
                    {"message_id": 3, "payload": '{"rfq_id": "R2", "customer_name": "Other Corp"}'})
    texts = {"name": "Dear NORDWIND AG,", "foreign": "other corp and li", "mail": '{"a": "write to Jo.Doe@mail.example.org"}', "no mail": "a@b and @example.org",
             "key": "key: sk-abcdef0123456789", "password": '{"note": "the password is hunter42x"}', "mention": "never share a password or API key"}
    generations = rows_of(spark, "generations", *[{"generation_id": k, "rfq_id": "R1", "draft_json": v} for k, v in texts.items()] * 2,
                          {"generation_id": "null", "rfq_id": "R1"})
    got = {r.generation_id: (r.names_party, r.has_email, r.has_secret) for r in guardrails.draft_sensitive_data(generations, inbox).collect()}
    assert got == {"name": (True, False, False), "foreign": (False, False, False), "mail": (False, True, False), "no mail": (False, False, False),
                   "key": (False, False, True), "password": (False, False, True), "mention": (False, False, False)}


def test_turnaround_matches_python(spark, mid_dir):
    received = {r["message_id"]: r["received_at"] for r in pq.read_table(f"{mid_dir}/rfq_inbox.parquet").to_pylist()}
    intake_at = {r.rfq_id: received[r.message_id] for r in intake.rfq_duplicate_classes(spark, mid_dir).where("duplicate_class = 'NEW'").collect()}
    queued = {r.rfq_id for r in approval.approval_queue(spark, mid_dir).collect()}
    drafted: dict = {}
    for g in pq.read_table(f"{mid_dir}/generations.parquet").to_pylist():
        if g["loop_arm"] == "on" and g["output_status"] == "completed" and g["draft_json"] is not None and g["rfq_id"] in intake_at:
            drafted[g["rfq_id"]] = min(drafted.get(g["rfq_id"], g["created_at"]), g["created_at"])
    at = {a["approval_id"]: a["decided_at"] for a in pq.read_table(f"{mid_dir}/approvals.parquet").to_pylist()}
    decided = {r.rfq_id: at[r.deciding_approval_id] for r in approval.approval_resolution(spark, mid_dir).collect()
               if r.outcome in ("APPROVED_BY_HUMAN", "REJECTED_BY_HUMAN")}

    def median(times, mine, unit):
        cut = sorted(int((times[r] - intake_at[r]) / dt.timedelta(seconds=unit)) for r in mine if r in times)
        return cut[(len(cut) - 1) // 2] if cut else None

    expected = {}
    for day in {t.date() for t in intake_at.values()}:
        mine = [r for r, t in intake_at.items() if t.date() == day]
        expected[day] = (len(mine), sum(r in queued for r in mine), sum(r in drafted for r in mine), sum(r in decided for r in mine),
                         median(drafted, mine, 1), median(decided, mine, 60))
    assert {r.intake_date: tuple(r[1:]) for r in approval.rfq_turnaround(spark, mid_dir).collect()} == expected


def test_margin_scenarios_agree_with_todays_risk(spark, odd_dir):
    rows = analytics.margin_target_scenarios(spark, odd_dir).collect()
    risk = {r.category: r for r in analytics.category_margin_risk(spark, odd_dir).collect()}
    today = {r.category: r for r in rows if r.target_shift == 0}
    assert set(today) == set(risk) and len(rows) == 4 * len(risk)
    for category, r in today.items():
        assert r.newly_violating_quotes == 0 and abs((r.revenue_leak_usd or 0) - (risk[category].revenue_leak_usd or 0)) < 0.01
        counts = [x.margin_violation_quotes for x in sorted(rows, key=lambda x: x.target_shift) if x.category == category]
        assert counts == sorted(counts)


def test_layer_views_show_the_raw_tables(spark, odd_dir):
    got = {r.view_name: r.n_rows for r in analytics.layer_views(spark, odd_dir).collect()}
    assert got == {"staged_products": read_table(spark, odd_dir, "products").count(), "staged_quotes": read_table(spark, odd_dir, "quotes").count(),
                   "quote_margins": analytics.quote_fact(spark, odd_dir).count()}
    assert set(spark.table("quote_margins").columns) == {*analytics.quote_fact(spark, odd_dir).columns, "is_margin_violated"}


def test_dashboard_datasets_come_from_one_build(spark, small_dir, tmp_path):
    counts = {r.dataset: r.n_rows for r in warehouse.dashboard_refresh(spark, small_dir, str(tmp_path)).collect()}
    stored = lambda name: sinks.read_current(spark, str(tmp_path), name)
    assert len(counts) == 9 and counts["quote_extract"] == stored("executive_kpis").first().total_quotes
    assert counts["revenue_leakage_deals"] == stored("cfo_alerts").first().won_bad_deals


def test_recovery_restores_the_newest_good_batch(spark, mid_dir, tmp_path, monkeypatch):
    root = str(tmp_path)
    good = [r for r in landing.raw_reload(spark, mid_dir).collect() if r.manifest_verified and r.parsed]
    got = {r.layer: r for r in landing.warehouse_recovery(spark, mid_dir, root).collect()}
    assert {r.batch_id for r in got.values()} == {good[-1].batch_id}
    assert got["raw_products"].n_rows == got["staged_products"].n_rows == good[-1].products_rows
    assert got["raw_quotes"].n_rows == got["staged_quotes"].n_rows == good[-1].quotes_rows
    assert got["cfo_quote_summary"].n_rows == sinks.read_current(spark, root, "summary_extract").count()
    before = {t: sinks.current_path(spark, root, t) for t in ("products", "quotes", "quote_fact", "quality_report")}

    def failing(*_):
        raise OSError("made-up write failure")

    monkeypatch.setattr(landing.reports, "summary_extract", failing)
    try:
        landing.warehouse_recovery(spark, mid_dir, root)
        raise AssertionError("the failure was swallowed")
    except OSError:
        assert before == {t: sinks.current_path(spark, root, t) for t in before}
