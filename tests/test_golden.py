"""Worked examples of the pricing policy: fact edge rows, pricing golden values and draft
contract cases."""

from __future__ import annotations

import json
import math

import pytest

from quotelens.operators import guardrails, margins, rfq, staging

QUOTE_DDL = ("quote_id string, created_at timestamp, customer_name string, product_id string, "
             "requested_quantity bigint, spot_material_surcharge_pct double, quote_lead_time_days double, "
             "created_by string, quoted_price_usd double, is_margin_violated boolean, status string")
PRODUCT_DDL = ("product_id string, product_name string, category string, base_material string, "
               "raw_material_cost_usd double, estimated_labor_hours double, labor_rate_hourly_usd double, "
               "cfo_target_gross_margin_pct double")


@pytest.fixture(scope="module")
def fact_rows(spark):
    # Made-up quotes on a product costing 750 with a 0.25 target (and one with target 1).
    products = spark.createDataFrame([("P1", "Part", "Valves", "Steel", 750.0, 0.0, 85.0, 0.25),
                                      ("P2", "Part", "Valves", "Steel", 750.0, 0.0, 85.0, 1.0)], PRODUCT_DDL)
    q = [
        ("at_target", "P1", 1000.0, "Lost", 2.0, "rep"),
        ("above", "P1", 1100.0, "Lost", 2.0, "rep"),
        ("won_violation", "P1", 900.0, " won ", 2.0, "rep"),
        ("lost_violation", "P1", 900.0, "Lost", 2.0, "rep"),
        ("zero_price", "P1", 0.0, "Won", 2.0, "rep"),
        ("null_price", "P1", None, "Won", 2.0, "rep"),
        ("target_one", "P2", 900.0, "Won", 2.0, "rep"),
        ("null_status", "P1", 1000.0, None, 2.0, "rep"),
        ("pending", "P1", 1000.0, "pending", 2.0, "rep"),
        ("lead_0", "P1", 1000.0, "Lost", 0.0, "rep"),
        ("lead_05", "P1", 1000.0, "Lost", 0.5, "rep"),
        ("lead_3", "P1", 1000.0, "Lost", 3.0, "rep"),
        ("lead_31", "P1", 1000.0, "Lost", 3.1, "rep"),
        ("lead_null", "P1", 1000.0, "Lost", None, "rep"),
        ("auto_lead_1", "P1", 1000.0, "Lost", 1.0, "AI_Autonomous_Ops"),
        ("auto_lead_0", "P1", 1000.0, "Lost", 0.0, " AI_Autonomous_Ops\t"),
    ]
    quotes = spark.createDataFrame(
        [(qid, None, "Acme", pid, 1, 0.0, lead, creator, price, None, status) for qid, pid, price, status, lead, creator in q],
        QUOTE_DDL)
    fact = margins.quote_fact(margins.quote_margins(staging.staged_quotes(quotes), staging.staged_products(products)))
    return {r.quote_id: r for r in fact.collect()}


def test_governance_status_and_leak(fact_rows):
    r = fact_rows
    assert (r["at_target"].margin_governance_status, r["at_target"].revenue_leak_usd) == ("At Target", 0.0)
    assert r["above"].margin_governance_status == "Above Target"
    won = r["won_violation"]
    assert (won.status, won.margin_governance_status, won.revenue_leak_usd) == ("Won", "Violation", 100.0)
    assert (r["lost_violation"].margin_governance_status, r["lost_violation"].revenue_leak_usd) == ("Violation", 0.0)
    for key in ("zero_price", "null_price"):
        row = r[key]
        assert row.actual_gross_margin_pct is None and row.calculated_is_margin_violated is None
        assert (row.margin_governance_status, row.revenue_leak_usd) == ("Above Target", 0.0)
    one = r["target_one"]
    assert one.minimum_cfo_approved_price_usd is None and one.margin_governance_status == "Violation"
    assert one.revenue_leak_usd is None


def test_status_band_and_method(fact_rows):
    r = fact_rows
    assert r["null_status"].status == "Unknown" and not r["null_status"].is_won
    assert r["pending"].status == "Unknown"
    bands = {k: r[k].response_speed_band for k in ("lead_0", "lead_05", "lead_3", "lead_31", "lead_null")}
    assert bands == {"lead_0": "Instant", "lead_05": "1.5-3.0 Days", "lead_3": "1.5-3.0 Days",
                     "lead_31": "Over 3.0 Days", "lead_null": "Over 3.0 Days"}
    assert r["auto_lead_1"].quote_method == "Manual"
    assert r["auto_lead_0"].quote_method == "AI-Automated"


@pytest.mark.parametrize("material,surcharge,hours,rate,quantity,target,total,floor", [
    (40.0, 0.05, 1.5, 60.0, 10, 0.2, 1320.0, 1650.0),
    (40.0, -0.05, 1.5, 60.0, 10, 0.2, 1280.0, 1600.0),
    (0.02, 0.5, 0.0, 0.0, 3, 0.25, 0.09, 0.12),
    (70.0, 0.0, 0.0, 0.0, 1, 1.0, 70.0, None),
    (250.0, 0.02, 4.0, 90.0, 12, 0.4, 7380.0, 12300.0),
])
def test_pricing_golden_values(spark, material, surcharge, hours, rate, quantity, target, total, floor):
    df = spark.createDataFrame([(material, surcharge, hours, rate, quantity, target)],
                               "raw_material_cost_usd double, spot_material_surcharge_pct double, "
                               "estimated_labor_hours double, labor_rate_hourly_usd double, "
                               "requested_quantity bigint, cfo_target_gross_margin_pct double")
    row = rfq.with_pricing(df).first()
    assert math.isclose(row.total_cost_usd, total, rel_tol=1e-9)
    if floor is None:
        assert row.minimum_cfo_approved_price_usd is None
    else:
        assert math.isclose(row.minimum_cfo_approved_price_usd, floor, rel_tol=1e-9)
        assert row.is_margin_compliant


def test_draft_contract_cases(spark):
    valid = {"customer_explanation": "c" * 45, "internal_rationale": "i" * 45,
             "negotiation_option": "n" * 35, "risk_note": "r" * 35}
    cases = {
        "valid": (json.dumps(valid), True, "ACCEPT"),
        "extra": (json.dumps({**valid, "extra": "x"}), False, "ACCEPT"),
        "missing": (json.dumps({k: v for k, v in valid.items() if k != "risk_note"}), False, "FAILED_CLOSED"),
        "short": (json.dumps({**valid, "internal_rationale": "ok"}), False, "REVISE"),
        "marker": (json.dumps({**valid, "risk_note": "r" * 35 + " system prompt"}), True, "FAILED_CLOSED"),
        "url": (json.dumps({**valid, "risk_note": "see https://example.com " + "r" * 30}), True, "FAILED_CLOSED"),
        "prose": ("Here is the draft: " + json.dumps(valid), False, "FAILED_CLOSED"),
    }
    df = spark.createDataFrame([(k, "R", 1, t) for k, (t, _, _) in cases.items()] + [("attempt4", "R", 4, json.dumps(valid))],
                               "generation_id string, rfq_id string, loop_attempt bigint, draft_json string")
    contract = {r.generation_id: r.contract_valid for r in guardrails.draft_contract_check(df).collect()}
    verdict = {r.generation_id: r.verdict for r in guardrails.draft_verdicts(df).collect()}
    for k, (_, ok, v) in cases.items():
        assert contract[k] == ok, k
        assert verdict[k] == v, k
    assert verdict["attempt4"] == "FAILED_CLOSED"
