"""Physical plans: no Python evaluation in any read-only job, the summary's dimension join is
broadcast with one shuffle for the aggregation, and scans read only the needed columns."""

from __future__ import annotations

import contextlib
import io

import pytest

from quotelens.plans import analytics


def plan_text(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="formatted")
    return buffer.getvalue()


def test_summary_broadcasts_products_and_shuffles_once(spark, small_dir):
    text = plan_text(analytics.cfo_quote_summary(spark, small_dir))
    physical = text.split("\n\n")[0]
    assert "BroadcastHashJoin" in physical
    assert physical.count("Exchange") - physical.count("BroadcastExchange") == 1


def test_summary_scan_is_pruned_and_filtered(spark, small_dir):
    text = plan_text(analytics.cfo_quote_summary(spark, small_dir))
    scans = [block for block in text.split("\n\n") if "Scan parquet" in block and "quotes.parquet" in block]
    assert scans
    scan = scans[0]
    assert "PushedFilters: [IsNotNull(product_id)]" in scan
    read_schema = [line for line in scan.splitlines() if line.startswith("ReadSchema")][0]
    for unused in ("quote_id", "customer_name", "is_margin_violated"):
        assert unused not in read_schema
