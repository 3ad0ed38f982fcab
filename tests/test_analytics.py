"""Quote analytics: staging, fact, summary and reports against independent DuckDB SQL."""

from __future__ import annotations

import pytest

from quotelens.operators import margins, reports, staging, summary
from quotelens.plans import analytics
from tests.conftest import assert_same_rows

CASES = [
    ("staged_products", analytics.staged_products, staging.STAGED_PRODUCTS_SQL),
    ("staged_quotes", analytics.staged_quotes, staging.STAGED_QUOTES_SQL),
    ("quote_fact", analytics.quote_fact, margins.QUOTE_FACT_SQL),
    ("cfo_quote_summary", analytics.cfo_quote_summary, summary.CFO_QUOTE_SUMMARY_SQL),
    ("customer_margin_risk", analytics.customer_margin_risk, reports.CUSTOMER_MARGIN_RISK_SQL),
    ("rep_margin_violations", analytics.rep_margin_violations, reports.REP_MARGIN_VIOLATIONS_SQL),
    ("product_margin_risk", analytics.product_margin_risk, reports.PRODUCT_MARGIN_RISK_SQL),
    ("monthly_leak_trend", analytics.monthly_leak_trend, reports.MONTHLY_LEAK_TREND_SQL),
    ("quote_extract", analytics.quote_extract, reports.QUOTE_EXTRACT_SQL),
    ("summary_extract", analytics.summary_extract, reports.SUMMARY_EXTRACT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_tables(spark, odd_dir, name, job, sql):
    assert assert_same_rows(job(spark, odd_dir), sql, odd_dir) > 0


@pytest.mark.parametrize("name,job,sql", CASES[:4], ids=[c[0] for c in CASES[:4]])
def test_matches_sql_on_small_tables(spark, small_dir, name, job, sql):
    assert_same_rows(job(spark, small_dir), sql, small_dir)


def test_summary_reconciles_with_kpis(spark, odd_dir):
    s = analytics.cfo_quote_summary(spark, odd_dir).groupBy().sum(
        "total_quotes", "won_quotes", "lost_quotes", "margin_violation_quotes").first()
    k = analytics.executive_kpis(spark, odd_dir).first()
    assert tuple(s) == (k.total_quotes, k.won_quotes, k.lost_quotes, k.margin_violation_quotes)


def test_approximate_distinct_customers_within_bound(spark, odd_dir):
    fact = analytics.quote_fact(spark, odd_dir)
    exact = {r[0]: r[1] for r in fact.groupBy("quote_month").agg(
        __import__("pyspark.sql.functions", fromlist=["x"]).countDistinct("customer_name")).collect()}
    for row in analytics.distinct_customers_approx(spark, odd_dir).collect():
        truth = exact[row.quote_month]
        assert abs(row.customers_estimate - truth) <= max(2, 0.05 * truth)


def test_approximate_margin_quantiles_within_rank_bound(spark, odd_dir):
    import math

    fact = analytics.quote_fact(spark, odd_dir).select("category", "actual_gross_margin_pct").collect()
    groups: dict = {}
    for cat, m in fact:
        if m is not None and not math.isnan(m):
            groups.setdefault(cat, []).append(m)
    for row in analytics.margin_quantiles_approx(spark, odd_dir).collect():
        values = sorted(groups.get(row.category, []))
        assert row.n == len(values)
        for q, got in ((0.5, row.p50), (0.9, row.p90)):
            target = math.ceil(q * len(values))
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * len(values) + 1e-9


def test_registered_views_answer_sql(spark, small_dir):
    names = analytics.register_views(spark, small_dir)
    assert "quote_fact" in names
    total = spark.sql("SELECT sum(total_quotes) FROM cfo_quote_summary").first()[0]
    assert total == spark.sql("SELECT count(*) FROM quote_fact").first()[0]


def test_cluster_conf_sizes_partitions_from_input():
    from quotelens.session import cluster_conf

    conf = cluster_conf(100 * 2**40, 8000)
    assert int(conf["spark.sql.shuffle.partitions"]) == 100 * 2**40 // (256 << 20)
    assert conf["spark.sql.adaptive.enabled"] == "true"
    assert int(cluster_conf(1, 16)["spark.sql.shuffle.partitions"]) == 32
