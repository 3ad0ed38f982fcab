"""Staging layer: cleaned product master and quote history, one row per raw row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelens.functions.pricing import (
    normalize_status,
    quote_method,
    response_speed_band,
    standard_unit_cost,
)
from quotelens.functions.text import clean_text
from quotelens.policy import DEFAULT_POLICY, Policy


def staged_products(products: DataFrame) -> DataFrame:
    """Trim text fields (blank -> NULL), keep ids and numbers, add the standard unit cost.

    The product id is deliberately not trimmed: a padded id must stay visible as an orphan.
    """
    return products.select(
        F.col("product_id"),
        clean_text(F.col("product_name")).alias("product_name"),
        clean_text(F.col("category")).alias("category"),
        clean_text(F.col("base_material")).alias("base_material"),
        F.col("raw_material_cost_usd").cast("double"),
        F.col("estimated_labor_hours").cast("double"),
        F.col("labor_rate_hourly_usd").cast("double"),
        F.col("cfo_target_gross_margin_pct").cast("double"),
        standard_unit_cost(
            F.col("raw_material_cost_usd"), F.col("estimated_labor_hours"), F.col("labor_rate_hourly_usd")
        ).alias("standard_unit_cost_usd"),
    )


def staged_quotes(quotes: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Trim names (blank -> NULL), normalize status, derive quote method and speed band."""
    created_by = clean_text(F.col("created_by"))
    lead = F.col("quote_lead_time_days")
    return quotes.select(
        F.col("quote_id"),
        F.col("created_at"),
        clean_text(F.col("customer_name")).alias("customer_name"),
        F.col("product_id"),
        F.col("requested_quantity").cast("bigint"),
        F.col("spot_material_surcharge_pct").cast("double"),
        lead.cast("double").alias("quote_lead_time_days"),
        created_by.alias("created_by"),
        F.col("quoted_price_usd").cast("double"),
        F.col("is_margin_violated").cast("boolean"),
        normalize_status(F.col("status")).alias("status"),
        quote_method(created_by, lead, policy).alias("quote_method"),
        response_speed_band(lead).alias("response_speed_band"),
    )


# DuckDB SQL stating what the staging layer returns, used to test the Spark code.
# ``{t}`` marks an expression to strip of edge white space.
def strip_sql(expr: str) -> str:
    return (r"regexp_replace(" + expr
            + r", '^[\s\x{0b}\pZ\x{85}\x{1c}-\x{1f}]+|[\s\x{0b}\pZ\x{85}\x{1c}-\x{1f}]+$', '', 'g')")


def clean_sql(expr: str) -> str:
    return f"nullif({strip_sql(expr)}, '')"


STAGED_PRODUCTS_SQL = f"""
SELECT product_id,
       {clean_sql('product_name')} AS product_name,
       {clean_sql('category')} AS category,
       {clean_sql('base_material')} AS base_material,
       raw_material_cost_usd, estimated_labor_hours, labor_rate_hourly_usd,
       cfo_target_gross_margin_pct,
       round(raw_material_cost_usd + estimated_labor_hours * labor_rate_hourly_usd, 2)
           AS standard_unit_cost_usd
FROM products
"""

STAGED_QUOTES_SQL = f"""
SELECT quote_id, created_at,
       {clean_sql('customer_name')} AS customer_name,
       product_id, requested_quantity, spot_material_surcharge_pct, quote_lead_time_days,
       {clean_sql('created_by')} AS created_by,
       quoted_price_usd, is_margin_violated,
       CASE upper({strip_sql('status')}) WHEN 'WON' THEN 'Won' WHEN 'LOST' THEN 'Lost'
            ELSE 'Unknown' END AS status,
       CASE WHEN {strip_sql('created_by')} = 'AI_Autonomous_Ops' AND quote_lead_time_days = 0
            THEN 'AI-Automated' ELSE 'Manual' END AS quote_method,
       CASE WHEN quote_lead_time_days = 0 THEN 'Instant'
            WHEN quote_lead_time_days <= 3 THEN '1.5-3.0 Days'
            ELSE 'Over 3.0 Days' END AS response_speed_band
FROM quotes
"""
