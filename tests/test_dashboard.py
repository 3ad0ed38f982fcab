"""Dashboard panels over five made-up quotes, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from quotelens.operators import reports

JAN, FEB = dt.date(2026, 1, 1), dt.date(2026, 2, 1)
AI, MANUAL, SLOW = "AI-Automated", "Manual", "Over 3.0 Days"
QUOTES = [
    ("Q1", JAN, AI, "Instant", "Valves", 0.0, 100.0, 60.0, True, False, 0.0),
    ("Q2", JAN, AI, "Instant", "Valves", 0.0, 50.0, 45.0, False, True, 0.0),
    ("Q3", JAN, MANUAL, SLOW, "Pumps", 4.0, 200.0, 190.0, True, True, 40.0),
    ("Q4", FEB, MANUAL, "1.5-3.0 Days", "Pumps", 2.0, 80.0, 40.0, False, None, 0.0),
    ("Q5", FEB, MANUAL, SLOW, "Pumps", 6.0, 20.0, 19.0, True, True, 5.0),
]
PANELS = {
    reports.cfo_alerts: [(2, 45.0, 0.5, 2 / 3)],
    reports.executive_kpis: [(5, 3, 2, 2, 3, 2, 0.6, 0.4, 2.4, 320.0, 51.0, 45.0)],
    reports.method_performance: [(MANUAL, 3, 2, 1, 2 / 3, 4.0, 220.0), (AI, 2, 1, 1, 0.5, 0.0, 100.0)],
    reports.speed_performance: [("Instant", 2, 1, 0.5, 0.0, 1), ("1.5-3.0 Days", 1, 0, 0.0, 2.0, 2), (SLOW, 2, 2, 1.0, 5.0, 3)],
    reports.category_margin_risk: [("Pumps", 3, 2, 2, 45.0, 220.0), ("Valves", 2, 1, 0, 0.0, 100.0)],
    reports.monthly_method_trend: [(JAN, AI, 2, 1, 0.5, 0.0), (JAN, MANUAL, 1, 1, 1.0, 4.0), (FEB, MANUAL, 2, 1, 0.5, 4.0)],
    reports.revenue_leakage_deals: [("Q3", JAN, "A", "Pumps", MANUAL, 200.0, 0.1, 0.2, 40.0), ("Q5", FEB, "A", "Pumps", MANUAL, 20.0, 0.1, 0.2, 5.0)],
}


@pytest.fixture(scope="module")
def fact(spark):
    return spark.createDataFrame(
        QUOTES, "quote_id string, quote_month date, quote_method string, response_speed_band string, category string, quote_lead_time_days double, "
        "quoted_price_usd double, estimated_total_cost_usd double, is_won boolean, calculated_is_margin_violated boolean, revenue_leak_usd double",
    ).selectExpr("*", "quote_month AS quote_date", "'A' AS customer_name", "0.1D AS actual_gross_margin_pct", "0.2D AS cfo_target_gross_margin_pct")


@pytest.mark.parametrize("panel", PANELS, ids=lambda panel: panel.__name__)
def test_panel(fact, panel):
    rows = panel(fact).collect()
    assert len(rows) == len(PANELS[panel])
    for row, expected in zip(rows, PANELS[panel]):
        assert tuple(row) == pytest.approx(expected) if all(isinstance(v, (int, float)) for v in expected) else [
            pytest.approx(v) if isinstance(v, float) else v for v in expected] == list(row)


def test_panels_of_no_quotes(fact):
    assert [panel(fact.limit(0)).count() for panel in PANELS] == [1, 1, 0, 0, 0, 0, 0]
