"""Data checks and the quality report against independent DuckDB SQL, on clean and damaged
tables."""

from __future__ import annotations

import pytest
from quotelens.plans import analytics, warehouse


def test_report_has_55_checks(spark, small_dir):
    report = warehouse.quality_report(spark, small_dir)
    rows = report.collect()
    assert len(rows) == 55
    assert len({r.check_name for r in rows}) == 55
    assert all(r.status == ("PASS" if r.failures == 0 else "FAIL") for r in rows)


def test_report_counts_the_rows_of_each_check(spark, odd_dir):
    failures = {r.check_name: r.failures for r in warehouse.quality_report(spark, odd_dir).collect()}
    for name in ("automated_policy_breaches", "flag_mismatches", "leak_mismatches", "summary_grain_duplicates", "summary_reconciliation"):
        assert failures[name] == getattr(analytics, name)(spark, odd_dir).count()
