"""Dashboard reports over the quote fact: alerts, KPI panel, performance and risk breakdowns,
leakage list and trends, plus the two reporting extracts.

Every report is one aggregation (partial aggregation before the shuffle) or one filter over the
fact; the only sorts are final ``orderBy`` calls on small, already aggregated results, except
for the extracts and the leakage list, which sort by a range-partitioned ``orderBy``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelens.functions.pricing import AUTOMATED, MANUAL, exact, round_exact
from quotelens.operators.summary import SUMMARY_COLUMNS, SUMMARY_KEYS, count_where

def _won() -> F.Column:
    return F.col("is_won")


def _violated() -> F.Column:
    return F.col("calculated_is_margin_violated")


def _price() -> F.Column:
    return F.col("quoted_price_usd")


def _won_revenue() -> F.Column:
    return F.sum(F.when(_won(), _price()).otherwise(F.lit(0.0)))


def _rate(num: str, den: str) -> F.Column:
    return F.try_divide(F.col(num).cast("double"), F.col(den).cast("double"))


def cfo_alerts(fact: DataFrame) -> DataFrame:
    """One row: won below-floor deals, their leak, and automated vs manual win rates."""
    method = F.col("quote_method")
    return fact.agg(
        count_where(_won() & _violated()).alias("won_bad_deals"),
        F.sum("revenue_leak_usd").alias("revenue_leak_usd"),
        count_where(_won() & (method == AUTOMATED)).alias("_ai_won"),
        count_where(method == AUTOMATED).alias("_ai"),
        count_where(_won() & (method == MANUAL)).alias("_manual_won"),
        count_where(method == MANUAL).alias("_manual"),
    ).select(
        "won_bad_deals", "revenue_leak_usd",
        _rate("_ai_won", "_ai").alias("ai_win_rate"),
        _rate("_manual_won", "_manual").alias("manual_win_rate"),
    )


def executive_kpis(fact: DataFrame) -> DataFrame:
    """One-row KPI panel. Compliance here is 1 - violations / total, so a NULL flag counts as
    compliant (the summary table counts it as non-compliant)."""
    return fact.agg(
        F.count(F.lit(1)).alias("total_quotes"),
        count_where(_won()).alias("won_quotes"),
        count_where(~_won()).alias("lost_quotes"),
        count_where(F.col("quote_method") == AUTOMATED).alias("ai_quotes"),
        count_where(_violated()).alias("margin_violation_quotes"),
        count_where(_violated() & _won()).alias("won_margin_violation_deals"),
        F.avg("quote_lead_time_days").alias("avg_quote_lead_time_days"),
        _won_revenue().alias("won_revenue_usd"),
        F.sum(F.when(_won(), _price() - F.col("estimated_total_cost_usd")).otherwise(F.lit(0.0))).alias("won_gross_profit_usd"),
        F.sum("revenue_leak_usd").alias("revenue_leak_usd"),
    ).select(
        "total_quotes", "won_quotes", "lost_quotes", "ai_quotes", "margin_violation_quotes",
        "won_margin_violation_deals",
        _rate("won_quotes", "total_quotes").alias("overall_win_rate"),
        (F.lit(1.0) - _rate("margin_violation_quotes", "total_quotes")).alias("margin_compliance_rate"),
        "avg_quote_lead_time_days", "won_revenue_usd", "won_gross_profit_usd", "revenue_leak_usd",
    )


def method_performance(fact: DataFrame) -> DataFrame:
    return (
        fact.groupBy("quote_method").agg(
            F.count(F.lit(1)).alias("total_quotes"),
            count_where(_won()).alias("won_quotes"),
            count_where(~_won()).alias("lost_quotes"),
            F.avg("quote_lead_time_days").alias("avg_quote_lead_time_days"),
            _won_revenue().alias("won_revenue_usd"),
        )
        .select("quote_method", "total_quotes", "won_quotes", "lost_quotes",
                _rate("won_quotes", "total_quotes").alias("win_rate"),
                "avg_quote_lead_time_days", "won_revenue_usd")
        .orderBy(F.col("win_rate").desc_nulls_last(), F.col("quote_method").asc_nulls_first())
    )


def speed_performance(fact: DataFrame) -> DataFrame:
    """Per speed band; ``speed_order`` comes from the mean lead time, not from the band."""
    avg_lead = F.col("avg_quote_lead_time_days")
    return (
        fact.groupBy("response_speed_band").agg(
            F.count(F.lit(1)).alias("total_quotes"),
            count_where(_won()).alias("won_quotes"),
            F.avg("quote_lead_time_days").alias("avg_quote_lead_time_days"),
        )
        .select("response_speed_band", "total_quotes", "won_quotes",
                _rate("won_quotes", "total_quotes").alias("win_rate"),
                "avg_quote_lead_time_days",
                F.when(avg_lead == 0, 1).when(avg_lead <= 3, 2).otherwise(3).cast("int").alias("speed_order"))
        .orderBy("speed_order", F.col("response_speed_band").asc_nulls_first())
    )


def category_margin_risk(fact: DataFrame) -> DataFrame:
    return (
        fact.groupBy("category").agg(
            F.count(F.lit(1)).alias("total_quotes"),
            count_where(_violated()).alias("margin_violation_quotes"),
            count_where(_violated() & _won()).alias("won_margin_violation_deals"),
            F.sum("revenue_leak_usd").alias("revenue_leak_usd"),
            _won_revenue().alias("won_revenue_usd"),
        )
        .orderBy(F.col("revenue_leak_usd").desc_nulls_last(), F.col("category").asc_nulls_first())
    )


def monthly_method_trend(fact: DataFrame) -> DataFrame:
    return (
        fact.groupBy("quote_month", "quote_method").agg(
            F.count(F.lit(1)).alias("total_quotes"),
            count_where(_won()).alias("won_quotes"),
            F.avg("quote_lead_time_days").alias("avg_quote_lead_time_days"),
        )
        .select("quote_month", "quote_method", "total_quotes", "won_quotes",
                _rate("won_quotes", "total_quotes").alias("win_rate"), "avg_quote_lead_time_days")
        .orderBy(F.col("quote_month").asc_nulls_first(), F.col("quote_method").asc_nulls_first())
    )


LEAKAGE_COLUMNS = [
    "quote_id", "quote_date", "customer_name", "category", "quote_method", "quoted_price_usd",
    "actual_gross_margin_pct", "cfo_target_gross_margin_pct", "revenue_leak_usd",
]


def revenue_leakage_deals(fact: DataFrame) -> DataFrame:
    """Every won quote below the CFO floor, largest leak first; no limit."""
    return (
        fact.where(_won() & _violated())
        .select(*LEAKAGE_COLUMNS)
        .orderBy(F.col("revenue_leak_usd").desc_nulls_last(), F.col("quote_id").asc_nulls_first())
    )


def customer_margin_risk(fact: DataFrame) -> DataFrame:
    return fact.groupBy("customer_name").agg(
        F.count(F.lit(1)).alias("total_quotes"),
        count_where(_won()).alias("won_quotes"),
        count_where(_violated()).alias("margin_violation_quotes"),
        count_where(_violated() & _won()).alias("won_margin_violation_deals"),
        F.sum("revenue_leak_usd").alias("revenue_leak_usd"),
        _won_revenue().alias("won_revenue_usd"),
    )


def rep_margin_violations(fact: DataFrame) -> DataFrame:
    return fact.groupBy("created_by").agg(
        F.count(F.lit(1)).alias("total_quotes"),
        count_where(_violated()).alias("margin_violation_quotes"),
        count_where(_violated() & _won()).alias("won_margin_violation_deals"),
        F.sum("revenue_leak_usd").alias("revenue_leak_usd"),
    ).select("created_by", "total_quotes", "margin_violation_quotes",
             _rate("margin_violation_quotes", "total_quotes").alias("violation_rate"),
             "won_margin_violation_deals", "revenue_leak_usd")


def product_margin_risk(fact: DataFrame) -> DataFrame:
    return fact.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("total_quotes"),
        count_where(_won()).alias("won_quotes"),
        count_where(_violated()).alias("margin_violation_quotes"),
        F.sum("revenue_leak_usd").alias("revenue_leak_usd"),
        F.avg("actual_gross_margin_pct").alias("avg_actual_gross_margin_pct"),
        F.avg("margin_variance_pct").alias("avg_margin_variance_pct"),
    )


def monthly_leak_trend(fact: DataFrame) -> DataFrame:
    """Monthly leak and won violations with running totals.

    The running window runs over the monthly aggregate (one row per month, a few hundred at
    most), so its single-partition window is bounded by the calendar, not by the data.
    """
    monthly = fact.groupBy("quote_month").agg(
        count_where(_won() & _violated()).alias("won_margin_violation_deals"),
        F.sum(exact("revenue_leak_usd")).alias("_leak"),
    )
    running = Window.orderBy(F.col("quote_month").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (
        monthly.select(
            "quote_month", "won_margin_violation_deals",
            round_exact("_leak").alias("revenue_leak_usd"),
            F.sum("won_margin_violation_deals").over(running).cast("bigint").alias("cumulative_won_margin_violation_deals"),
            round_exact(F.sum("_leak").over(running)).alias("cumulative_revenue_leak_usd"),
        )
        .orderBy(F.col("quote_month").asc_nulls_first())
    )


EXTRACT_COLUMNS = [
    "quote_id", "created_at", "quote_date", "quote_month", "customer_name", "product_id",
    "product_name", "category", "base_material", "requested_quantity", "quote_method",
    "created_by", "quote_lead_time_days", "response_speed_band", "status", "is_won",
    "quoted_price_usd", "estimated_total_cost_usd", "minimum_cfo_approved_price_usd",
    "cfo_target_gross_margin_pct", "actual_gross_margin_pct", "margin_variance_pct",
    "calculated_is_margin_violated", "margin_governance_status", "revenue_leak_usd",
]


def quote_extract(fact: DataFrame) -> DataFrame:
    """The 25 dashboard columns of the fact, oldest quote first (NULL times first)."""
    return fact.select(*EXTRACT_COLUMNS).orderBy(F.col("created_at").asc_nulls_first())


def summary_extract(summary: DataFrame) -> DataFrame:
    return summary.select(*SUMMARY_COLUMNS).orderBy(*[F.col(k).asc_nulls_first() for k in SUMMARY_KEYS])


def distinct_customers_approx(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per month (fixed memory per group).

    ``rsd`` 0.01 keeps the estimate well within 5 % of the true count.
    """
    return fact.groupBy("quote_month").agg(
        F.count(F.lit(1)).alias("exact_rows"),
        F.approx_count_distinct("customer_name", rsd).alias("customers_estimate"),
    )


def margin_quantiles_approx(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Greenwald-Khanna quantile sketches of actual margin per category (rank error 1/accuracy)."""
    margin = F.col("actual_gross_margin_pct")
    valid = margin.isNotNull() & ~F.isnan(margin)
    kept = F.when(valid, margin)
    return fact.groupBy("category").agg(
        count_where(valid).alias("n"),
        F.percentile_approx(kept, 0.5, accuracy).alias("p50"),
        F.percentile_approx(kept, 0.9, accuracy).alias("p90"),
    )


# DuckDB SQL stating each report over the fact; used to test the Spark code.
def _with_fact(select: str) -> str:
    from quotelens.operators.margins import FACT_CTES

    return FACT_CTES + select


CUSTOMER_MARGIN_RISK_SQL = _with_fact("""
SELECT customer_name, count(*) AS total_quotes,
       count(*) FILTER (WHERE is_won) AS won_quotes,
       count(*) FILTER (WHERE calculated_is_margin_violated) AS margin_violation_quotes,
       count(*) FILTER (WHERE calculated_is_margin_violated AND is_won) AS won_margin_violation_deals,
       sum(revenue_leak_usd) AS revenue_leak_usd,
       sum(CASE WHEN is_won THEN quoted_price_usd ELSE 0 END) AS won_revenue_usd
FROM quote_fact GROUP BY customer_name
""")

REP_MARGIN_VIOLATIONS_SQL = _with_fact("""
SELECT created_by, count(*) AS total_quotes,
       count(*) FILTER (WHERE calculated_is_margin_violated) AS margin_violation_quotes,
       (count(*) FILTER (WHERE calculated_is_margin_violated))::DOUBLE / count(*) AS violation_rate,
       count(*) FILTER (WHERE calculated_is_margin_violated AND is_won) AS won_margin_violation_deals,
       sum(revenue_leak_usd) AS revenue_leak_usd
FROM quote_fact GROUP BY created_by
""")

PRODUCT_MARGIN_RISK_SQL = _with_fact("""
SELECT product_id, count(*) AS total_quotes,
       count(*) FILTER (WHERE is_won) AS won_quotes,
       count(*) FILTER (WHERE calculated_is_margin_violated) AS margin_violation_quotes,
       sum(revenue_leak_usd) AS revenue_leak_usd,
       avg(actual_gross_margin_pct) AS avg_actual_gross_margin_pct,
       avg(margin_variance_pct) AS avg_margin_variance_pct
FROM quote_fact GROUP BY product_id
""")

MONTHLY_LEAK_TREND_SQL = _with_fact("""
SELECT quote_month, won_margin_violation_deals, CAST(round(leak, 2) AS DOUBLE) AS revenue_leak_usd,
       CAST(sum(won_margin_violation_deals) OVER w AS BIGINT) AS cumulative_won_margin_violation_deals,
       CAST(round(sum(leak) OVER w, 2) AS DOUBLE) AS cumulative_revenue_leak_usd
FROM (
  SELECT quote_month,
         count(*) FILTER (WHERE is_won AND calculated_is_margin_violated) AS won_margin_violation_deals,
         sum(CAST(revenue_leak_usd AS DECIMAL(38,10))) AS leak
  FROM quote_fact GROUP BY quote_month)
WINDOW w AS (ORDER BY quote_month NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
ORDER BY quote_month NULLS FIRST
""")

QUOTE_EXTRACT_SQL = _with_fact(
    "SELECT " + ", ".join(EXTRACT_COLUMNS) + " FROM quote_fact ORDER BY created_at NULLS FIRST")


def _summary_extract_sql() -> str:
    from quotelens.operators.summary import CFO_QUOTE_SUMMARY_SQL

    return ("SELECT * FROM (" + CFO_QUOTE_SUMMARY_SQL + ") ORDER BY quote_month NULLS FIRST, "
            "quote_method NULLS FIRST, response_speed_band NULLS FIRST, category NULLS FIRST")


SUMMARY_EXTRACT_SQL = _summary_extract_sql()
