"""Quote-analytics jobs: staging, fact, summary and dashboard reports from the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotelens.operators import margins, quality, reports, staging, summary
from quotelens.policy import DEFAULT_POLICY, Policy
from quotelens.sources.tables import read_table


def staged_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return staging.staged_products(read_table(spark, base_dir, "products"))


def staged_quotes(spark: SparkSession, base_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return staging.staged_quotes(read_table(spark, base_dir, "quotes"), policy)


def quote_margins(spark: SparkSession, base_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Fact rows plus the stored violation flag (the layer the flag checks read)."""
    return margins.quote_margins(
        staged_quotes(spark, base_dir, policy), staged_products(spark, base_dir), policy)


def quote_fact(spark: SparkSession, base_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return margins.quote_fact(quote_margins(spark, base_dir, policy))


def cfo_quote_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return summary.cfo_quote_summary(quote_fact(spark, base_dir))


def cfo_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.cfo_alerts(quote_fact(spark, base_dir))


def executive_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.executive_kpis(quote_fact(spark, base_dir))


def method_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.method_performance(quote_fact(spark, base_dir))


def speed_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.speed_performance(quote_fact(spark, base_dir))


def category_margin_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.category_margin_risk(quote_fact(spark, base_dir))


def monthly_method_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.monthly_method_trend(quote_fact(spark, base_dir))


def revenue_leakage_deals(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.revenue_leakage_deals(quote_fact(spark, base_dir))


def customer_margin_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.customer_margin_risk(quote_fact(spark, base_dir))


def rep_margin_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.rep_margin_violations(quote_fact(spark, base_dir))


def product_margin_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.product_margin_risk(quote_fact(spark, base_dir))


def monthly_leak_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.monthly_leak_trend(quote_fact(spark, base_dir))


def quote_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.quote_extract(quote_fact(spark, base_dir))


def summary_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.summary_extract(cfo_quote_summary(spark, base_dir))


def distinct_customers_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.distinct_customers_approx(quote_fact(spark, base_dir))


def margin_quantiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.margin_quantiles_approx(quote_fact(spark, base_dir))


# ---------------------------------------------------------------- data checks

def build_layers(spark: SparkSession, base_dir: str, policy: Policy = DEFAULT_POLICY) -> quality.Layers:
    """All layers of one build as plans over the raw tables of ``base_dir``; nothing is stored."""
    products = staging.staged_products(read_table(spark, base_dir, "products"))
    quotes = staging.staged_quotes(read_table(spark, base_dir, "quotes"), policy)
    margin_rows = margins.quote_margins(quotes, products, policy)
    fact = margins.quote_fact(margin_rows)
    return quality.Layers(products, quotes, margin_rows, fact, summary.cfo_quote_summary(fact))


def not_null_failures(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.not_null_failures(build_layers(spark, base_dir))


def unique_failures(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.unique_failures(build_layers(spark, base_dir))


def accepted_value_failures(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.accepted_value_failures(build_layers(spark, base_dir))


def orphan_quotes(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.orphan_quotes(build_layers(spark, base_dir))


def automated_policy_breaches(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.automated_policy_breaches(quote_fact(spark, base_dir))


def violation_count_check(spark: SparkSession, base_dir: str, expected: int = 18) -> DataFrame:
    return quality.violation_count_check(quote_fact(spark, base_dir), expected)


def flag_mismatches(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.flag_mismatches(quote_margins(spark, base_dir))


def leak_mismatches(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.leak_mismatches(quote_fact(spark, base_dir))


def summary_grain_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.summary_grain_duplicates(cfo_quote_summary(spark, base_dir))


def summary_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    layers = build_layers(spark, base_dir)
    return quality.summary_reconciliation(layers.quote_fact, layers.cfo_quote_summary)


def win_propensity_model(spark: SparkSession, base_dir: str) -> DataFrame:
    from quotelens.operators import model

    return model.win_propensity(quote_fact(spark, base_dir))


def register_views(spark: SparkSession, base_dir: str, policy: Policy = DEFAULT_POLICY) -> list[str]:
    """Expose the staging and margin layers to SQL as temporary views without storing them.

    Views: staged_products, staged_quotes, quote_margins, quote_fact, cfo_quote_summary. They
    are lazy plans, so a SQL query over them is optimized together with the layers.
    """
    layers = build_layers(spark, base_dir, policy)
    views = {
        "staged_products": layers.staged_products,
        "staged_quotes": layers.staged_quotes,
        "quote_margins": layers.quote_margins,
        "quote_fact": layers.quote_fact,
        "cfo_quote_summary": layers.cfo_quote_summary,
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


def layer_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Register the views of the cleaned and margin layers and count each through SQL."""
    register_views(spark, base_dir)
    counts = [f"SELECT '{view}' AS view_name, count(*) AS n_rows FROM {view}" for view in ("staged_products", "staged_quotes", "quote_margins")]
    return spark.sql(" UNION ALL ".join(counts))


def margin_target_scenarios(spark: SparkSession, base_dir: str) -> DataFrame:
    return margins.margin_target_scenarios(quote_fact(spark, base_dir))
