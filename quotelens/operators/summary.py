"""Monthly CFO summary: 15 measures by month, method, speed band and category."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelens.functions.pricing import exact_total

SUMMARY_KEYS = ["quote_month", "quote_method", "response_speed_band", "category"]

SUMMARY_COLUMNS = SUMMARY_KEYS + [
    "total_quotes", "won_quotes", "lost_quotes", "win_rate", "avg_quote_lead_time_days",
    "total_quoted_value_usd", "won_revenue_usd", "won_gross_profit_usd",
    "margin_violation_quotes", "won_margin_violation_deals", "margin_compliance_rate",
    "revenue_leak_usd", "avg_cfo_target_margin_pct", "avg_actual_gross_margin_pct",
    "avg_margin_variance_pct",
]


def count_where(cond) -> F.Column:
    """Number of rows where ``cond`` is true (NULL counts as false); 0 on empty input."""
    return F.count(F.when(cond, F.lit(1)))


def summary_measures() -> list:
    """Aggregate expressions of the summary; all are algebraic, so Spark combines them
    map-side (partial aggregation) before the shuffle on the grouping keys. Measures that are
    published rounded are summed as decimals so their rounding does not depend on the order
    in which partitions are combined."""
    won = F.col("is_won")
    violated = F.col("calculated_is_margin_violated")
    price = F.col("quoted_price_usd")
    return [
        F.count(F.lit(1)).alias("total_quotes"),
        count_where(won).alias("won_quotes"),
        count_where(~won).alias("lost_quotes"),
        exact_total("quote_lead_time_days", F.avg).alias("_avg_lead"),
        exact_total(price).alias("_value"),
        exact_total(F.when(won, price).otherwise(F.lit(0.0))).alias("_won_revenue"),
        exact_total(F.when(won, price - F.col("estimated_total_cost_usd")).otherwise(F.lit(0.0))).alias("_won_profit"),
        count_where(violated).alias("margin_violation_quotes"),
        count_where(violated & won).alias("won_margin_violation_deals"),
        count_where(violated == F.lit(False)).alias("_compliant"),
        exact_total("revenue_leak_usd").alias("_leak"),
        F.avg("cfo_target_gross_margin_pct").alias("avg_cfo_target_margin_pct"),
        F.avg("actual_gross_margin_pct").alias("avg_actual_gross_margin_pct"),
        F.avg("margin_variance_pct").alias("avg_margin_variance_pct"),
    ]


def finish_summary(aggregated: DataFrame) -> DataFrame:
    """Turn the raw aggregate columns into the published, rounded measures."""
    total = F.col("total_quotes")
    return aggregated.select(
        *SUMMARY_KEYS,
        "total_quotes", "won_quotes", "lost_quotes",
        F.try_divide(F.col("won_quotes").cast("double"), total).alias("win_rate"),
        F.col("_avg_lead").alias("avg_quote_lead_time_days"),
        F.col("_value").alias("total_quoted_value_usd"),
        F.col("_won_revenue").alias("won_revenue_usd"),
        F.col("_won_profit").alias("won_gross_profit_usd"),
        "margin_violation_quotes", "won_margin_violation_deals",
        F.try_divide(F.col("_compliant").cast("double"), total).alias("margin_compliance_rate"),
        F.col("_leak").alias("revenue_leak_usd"),
        "avg_cfo_target_margin_pct", "avg_actual_gross_margin_pct", "avg_margin_variance_pct",
    )


def cfo_quote_summary(fact: DataFrame) -> DataFrame:
    """One row per (month, method, speed band, category); a NULL key forms its own group."""
    return finish_summary(fact.groupBy(*SUMMARY_KEYS).agg(*summary_measures()))


def exact_mean_sql(expr: str) -> str:
    """DuckDB: mean of ``expr`` on 1e-10 units, rounded half away from zero to cents, exactly."""
    total = f"sum(CAST(round(({expr}) * 10000000000) AS HUGEINT))"
    n = f"nullif(count({expr}), 0)"
    return (f"CAST(sign({total}) * ((abs({total}) * 2 + {n} * 100000000) // (2 * {n} * 100000000)) AS DOUBLE) / 100")


# DuckDB SQL of the summary over the fact (``FACT_CTES`` supplies quote_fact); used in tests.
SUMMARY_SELECT_SQL = """
SELECT quote_month, quote_method, response_speed_band, category,
       count(*) AS total_quotes,
       count(*) FILTER (WHERE is_won) AS won_quotes,
       count(*) FILTER (WHERE NOT is_won) AS lost_quotes,
       (count(*) FILTER (WHERE is_won))::DOUBLE / count(*) AS win_rate,
       {exact_mean} AS avg_quote_lead_time_days,
       CAST(round(sum(CAST(quoted_price_usd AS DECIMAL(38,10))), 2) AS DOUBLE) AS total_quoted_value_usd,
       CAST(round(sum(CAST(CASE WHEN is_won THEN quoted_price_usd ELSE 0 END AS DECIMAL(38,10))), 2)
           AS DOUBLE) AS won_revenue_usd,
       CAST(round(sum(CAST(CASE WHEN is_won THEN quoted_price_usd - estimated_total_cost_usd ELSE 0 END
           AS DECIMAL(38,10))), 2) AS DOUBLE) AS won_gross_profit_usd,
       count(*) FILTER (WHERE calculated_is_margin_violated) AS margin_violation_quotes,
       count(*) FILTER (WHERE calculated_is_margin_violated AND is_won) AS won_margin_violation_deals,
       (count(*) FILTER (WHERE calculated_is_margin_violated = false))::DOUBLE / count(*)
           AS margin_compliance_rate,
       CAST(round(sum(CAST(revenue_leak_usd AS DECIMAL(38,10))), 2) AS DOUBLE) AS revenue_leak_usd,
       avg(cfo_target_gross_margin_pct) AS avg_cfo_target_margin_pct,
       avg(actual_gross_margin_pct) AS avg_actual_gross_margin_pct,
       avg(margin_variance_pct) AS avg_margin_variance_pct
FROM quote_fact
GROUP BY ALL
""".replace("{exact_mean}", exact_mean_sql("quote_lead_time_days"))


def _summary_sql() -> str:
    from quotelens.operators.margins import FACT_CTES

    return FACT_CTES + SUMMARY_SELECT_SQL


CFO_QUOTE_SUMMARY_SQL = _summary_sql()
