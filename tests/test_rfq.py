"""RFQ intake: validation and decisions against a plain-Python reading of the rules."""

from __future__ import annotations

import datetime as dt
import json
import math
import re

import pyarrow.parquet as pq

from quotelens.operators import rfq
from quotelens.plans import intake

KEYS = set(rfq.RFQ_KEYS)


class _Duplicate(Exception):
    pass


def _pairs(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _Duplicate()
    return dict(pairs)


def _number(v) -> bool:
    return isinstance(v, (int, float)) and not isinstance(v, bool) and math.isfinite(v)


def python_is_valid(payload) -> bool:
    if payload is None:
        return False
    try:
        obj = json.loads(payload, object_pairs_hook=_pairs)
    except (ValueError, _Duplicate):
        return False
    if not isinstance(obj, dict) or set(obj) != KEYS:
        return False
    s = obj
    ok = isinstance(s["rfq_id"], str) and re.fullmatch(r"RFQ-[0-9]{4}-[0-9]{5}", s["rfq_id"]) is not None
    for name in ("customer_name", "sales_rep"):
        ok &= isinstance(s[name], str) and 1 <= len(s[name]) <= 120
    ok &= isinstance(s["product_id"], str) and re.fullmatch(r"[A-Z0-9-]{3,40}", s["product_id"]) is not None
    q = s["requested_quantity"]
    ok &= _number(q) and q == int(q) and 1 <= q <= 100000
    ok &= _number(s["spot_material_surcharge_pct"]) and -0.05 <= s["spot_material_surcharge_pct"] <= 0.15
    ok &= _number(s["requested_discount_pct"]) and 0 <= s["requested_discount_pct"] <= 0.3
    d = s["requested_delivery_date"]
    date_ok = isinstance(d, str) and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", d) is not None
    if date_ok:
        try:
            dt.date.fromisoformat(d)
        except ValueError:
            date_ok = False
    ok &= date_ok
    ok &= s["request_channel"] in ("webhook", "manual_test")
    return bool(ok)


def test_validation_matches_python_rules(spark, mid_dir):
    table = pq.read_table(f"{mid_dir}/rfq_inbox.parquet", columns=["message_id", "payload"]).to_pylist()
    expected = {r["message_id"]: python_is_valid(r["payload"]) for r in table}
    got = {r.message_id: r for r in intake.rfq_validation(spark, mid_dir).collect()}
    assert set(got) == set(expected)
    mismatched = [m for m in expected if got[m].is_valid != expected[m]]
    assert not mismatched, mismatched[:5]
    for row in got.values():
        assert (len(row.error_codes) == 0) == row.is_valid
        if not row.is_valid:
            assert row.customer_name is None and row.requested_quantity is None


def test_validation_edge_payloads(spark):
    # Made-up payloads for the test, each breaking one rule of the request schema.
    base = {"rfq_id": "RFQ-2026-00001", "customer_name": "Acme", "product_id": "VLV-2147",
            "requested_quantity": 100, "spot_material_surcharge_pct": 0.08,
            "requested_delivery_date": "2026-05-01", "requested_discount_pct": 0.0,
            "sales_rep": "rep_a", "request_channel": "webhook"}
    cases = [
        (json.dumps(base), True),
        (json.dumps(base) + " trailing", False),
        *[(json.dumps(base).replace('"requested_quantity": 100', f'"requested_quantity": {number}'), whole)
          for number, whole in [("30", True), ("30.0", True), ("3e1", True), ("3000E-2", True), ("30.5", False), ("305e-1", False),
                                ("30.00000000000000000000001", False), ("1e400", False), ("100000.0", True), ("1e6", False), ('"30"', False)]],
        (json.dumps({**base, "extra": 1}), False),
        (json.dumps({**base, "requested_delivery_date": "2026-02-30"}), False),
        (json.dumps({**base, "spot_material_surcharge_pct": 0.151}), False),
        (json.dumps({**base, "spot_material_surcharge_pct": -0.05}), True),
        (json.dumps({**base, "customer_name": "x" * 121}), False),
        (json.dumps(base)[:-1] + ', "rfq_id": "RFQ-2026-00001"}', False),
        ("[1, 2]", False),
        (None, False),
    ]
    inbox = spark.createDataFrame([(i, p) for i, (p, _) in enumerate(cases)], "message_id bigint, payload string")
    got = {r.message_id: r.is_valid for r in rfq.validate_rfqs(inbox).collect()}
    assert got == {i: ok for i, (_, ok) in enumerate(cases)}


def test_decision_ladder_cases(spark):
    # Made-up catalog and requests, one per rung of the ladder.
    products = spark.createDataFrame(
        [("VLV-1", "Valve", "Valves", 40.0, 1.5, 60.0, 0.2),
         ("DUP-1", "Dup", "Valves", 40.0, 1.5, 60.0, 0.2),
         ("DUP-1", "Dup", "Valves", 45.0, 1.5, 60.0, 0.2),
         ("ONE-1", "One", "Valves", 40.0, 1.5, 60.0, 1.0)],
        "product_id string, product_name string, category string, raw_material_cost_usd double, "
        "estimated_labor_hours double, labor_rate_hourly_usd double, cfo_target_gross_margin_pct double"
    ).withColumn("base_material", __import__("pyspark.sql.functions", fromlist=["lit"]).lit("Steel"))
    base = {"rfq_id": "RFQ-2026-00001", "customer_name": "Acme", "product_id": "VLV-1",
            "requested_quantity": 10, "spot_material_surcharge_pct": 0.05,
            "requested_delivery_date": "2026-05-01", "requested_discount_pct": 0.0,
            "sales_rep": "rep_a", "request_channel": "webhook"}
    cases = [
        ({}, "PENDING_HUMAN_APPROVAL"),
        ({"requested_quantity": 501}, "REVIEW_REQUIRED_HIGH_QUANTITY"),
        ({"requested_discount_pct": 0.05}, "REVIEW_REQUIRED_DISCOUNT"),
        ({"product_id": "UNK-1"}, "FAILED_CLOSED"),
        ({"product_id": "DUP-1"}, "FAILED_CLOSED"),
        ({"product_id": "ONE-1"}, "FAILED_CLOSED"),
        ({"spot_material_surcharge_pct": 0.151}, "FAILED_CLOSED"),
    ]
    inbox = spark.createDataFrame([(i, json.dumps({**base, **c})) for i, (c, _) in enumerate(cases)],
                                  "message_id bigint, payload string")
    decided = rfq.decide_rfqs(rfq.validate_rfqs(inbox), products)
    got = {r.message_id: r.decision_code for r in decided.collect()}
    assert got == {i: code for i, (_, code) in enumerate(cases)}
    priced = {r.message_id: r for r in decided.collect()}[0]
    assert math.isclose(priced.total_cost_usd, 1320.0)
    assert math.isclose(priced.minimum_cfo_approved_price_usd, 1650.0)


def test_batch_rerun_adds_nothing(spark, small_dir, tmp_path):
    root = str(tmp_path / "intake")
    first = intake.rfq_batch_decisions(spark, small_dir, root)
    ledger_1 = intake.request_ledger(spark, small_dir, root).count()
    second = intake.rfq_batch_decisions(spark, small_dir, root)
    assert first.exceptAll(second).count() == 0 and second.exceptAll(first).count() == 0
    ledger = intake.request_ledger(spark, small_dir, root)
    assert ledger.count() == ledger_1 == ledger.select("rfq_id").distinct().count()
    dup = first.where("duplicate_class = 'DUPLICATE'").select("message_id", "decision_code")
    assert dup.where("decision_code is null").count() == 0
