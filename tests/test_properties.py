"""Properties: results do not depend on partitioning, and the decision ladder agrees with a
plain-Python ladder on generated requests."""

from __future__ import annotations

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quotelens.operators import margins, rfq, staging, summary
from quotelens.sources.tables import read_table
from tests.conftest import assert_frames_close


def _summary(spark, base_dir, quotes):
    products = staging.staged_products(read_table(spark, base_dir, "products"))
    fact = margins.quote_fact(margins.quote_margins(staging.staged_quotes(quotes), products))
    return summary.cfo_quote_summary(fact)


def test_summary_does_not_depend_on_partitioning(spark, odd_dir):
    quotes = read_table(spark, odd_dir, "quotes")
    one = _summary(spark, odd_dir, quotes.coalesce(1))
    many = _summary(spark, odd_dir, quotes.repartition(7))
    rounded = ["quote_month", "quote_method", "response_speed_band", "category", "total_quotes", "won_quotes",
               "lost_quotes", "avg_quote_lead_time_days", "total_quoted_value_usd", "won_revenue_usd",
               "won_gross_profit_usd", "margin_violation_quotes", "revenue_leak_usd"]
    # Rounded money and counts are exact whatever the partitioning; means agree to rounding.
    assert one.select(*rounded).exceptAll(many.select(*rounded)).count() == 0
    assert_frames_close(one, many)


def python_ladder(quantity, surcharge, discount, target, material, hours, rate):
    if not (1 <= quantity <= 100000 and -0.05 <= surcharge <= 0.15 and 0 <= discount <= 0.30):
        return "FAILED_CLOSED"
    if target is None or target > 1 or target == 1:
        return "FAILED_CLOSED"
    total = (material * (1 + surcharge) + hours * rate) * quantity
    floor = total / (1 - target)
    if floor == 0:
        return "FAILED_CLOSED"
    margin = (floor - total) / floor
    if margin < target - 0.000001:
        return "REVIEW_REQUIRED_CFO_MARGIN"
    if quantity >= 501:
        return "REVIEW_REQUIRED_HIGH_QUANTITY"
    if discount > 0:
        return "REVIEW_REQUIRED_DISCOUNT"
    return "PENDING_HUMAN_APPROVAL"


requests = st.lists(st.tuples(
    st.integers(min_value=1, max_value=2000),
    st.sampled_from([-0.05, 0.0, 0.08, 0.15]),
    st.sampled_from([0.0, 0.05, 0.3]),
    st.sampled_from([0.25, 0.3, 0.95]),
), min_size=1, max_size=20)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(requests)
def test_ladder_matches_python(spark, cases):
    # Made-up product catalog and requests generated for the property.
    products = spark.createDataFrame(
        [(f"P-{i}", "Part", "Valves", 120.0, 2.5, 85.0, target) for i, (_, _, _, target) in enumerate(cases)],
        "product_id string, product_name string, category string, raw_material_cost_usd double, "
        "estimated_labor_hours double, labor_rate_hourly_usd double, cfo_target_gross_margin_pct double")
    payloads = [(i, json.dumps({"rfq_id": f"RFQ-2026-{i:05d}", "customer_name": "Acme", "product_id": f"P-{i}",
                                "requested_quantity": q, "spot_material_surcharge_pct": s,
                                "requested_delivery_date": "2026-05-01", "requested_discount_pct": d,
                                "sales_rep": "rep_a", "request_channel": "webhook"}))
                for i, (q, s, d, _) in enumerate(cases)]
    inbox = spark.createDataFrame(payloads, "message_id bigint, payload string")
    got = {r.message_id: r.decision_code for r in rfq.decide_rfqs(rfq.validate_rfqs(inbox), products).collect()}
    expected = {i: python_ladder(q, s, d, t, 120.0, 2.5, 85.0) for i, (q, s, d, t) in enumerate(cases)}
    assert got == expected
