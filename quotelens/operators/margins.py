"""Margin layer: quotes joined to products, with cost, CFO floor, margin, flags and leak."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import ROUND_HALF_UP, Decimal, localcontext
from math import isfinite

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelens.functions.pricing import (
    WON,
    governance_status,
    gross_margin,
    is_below_target,
    price_floor,
    revenue_leak,
    unit_cost,
)
from quotelens.policy import DEFAULT_POLICY, Policy

FACT_COLUMNS = [
    "quote_id", "created_at", "quote_date", "quote_month", "customer_name", "product_id",
    "product_name", "category", "base_material", "requested_quantity", "quote_method",
    "created_by", "quote_lead_time_days", "response_speed_band", "status", "is_won",
    "spot_material_surcharge_pct", "raw_material_cost_usd", "estimated_labor_hours",
    "labor_rate_hourly_usd", "standard_unit_cost_usd", "actual_unit_cost_usd",
    "estimated_total_cost_usd", "quoted_price_usd", "minimum_cfo_approved_price_usd",
    "cfo_target_gross_margin_pct", "actual_gross_margin_pct", "margin_variance_pct",
    "calculated_is_margin_violated", "is_violation_flag_consistent",
    "margin_governance_status", "revenue_leak_usd",
]


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def quote_margins(staged_quotes: DataFrame, staged_products: DataFrame,
                  policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Inner join on the exact product id, then every per-quote pricing measure.

    Orphan quotes vanish and a product listed twice doubles its quotes, as in the source model.
    The product side is a small dimension: the planner broadcasts it when its size estimate is
    under ``spark.sql.autoBroadcastJoinThreshold`` and falls back to a sort-merge join (with
    adaptive skew splitting for the hot catalog product) when it is not.
    """
    products = staged_products.select(
        "product_id", "product_name", "category", "base_material", "raw_material_cost_usd",
        "estimated_labor_hours", "labor_rate_hourly_usd", "cfo_target_gross_margin_pct",
        "standard_unit_cost_usd",
    )
    joined = staged_quotes.join(products, "product_id", "inner")
    target = F.col("cfo_target_gross_margin_pct")
    price = F.col("quoted_price_usd")
    margin = F.col("actual_gross_margin_pct")
    violated = F.col("calculated_is_margin_violated")
    return (
        joined
        .withColumn("actual_unit_cost_usd", unit_cost(
            F.col("raw_material_cost_usd"), F.col("spot_material_surcharge_pct"),
            F.col("estimated_labor_hours"), F.col("labor_rate_hourly_usd")))
        .withColumn("estimated_total_cost_usd", F.col("actual_unit_cost_usd") * F.col("requested_quantity"))
        .withColumn("minimum_cfo_approved_price_usd", price_floor(F.col("estimated_total_cost_usd"), target))
        .withColumn("actual_gross_margin_pct", gross_margin(price, F.col("estimated_total_cost_usd")))
        .withColumn("margin_variance_pct", margin - target)
        .withColumn("calculated_is_margin_violated", is_below_target(margin, target, policy))
        .withColumn("is_violation_flag_consistent", F.col("is_margin_violated") == violated)
        .withColumn("margin_governance_status", governance_status(violated, margin, target, policy))
        .withColumn("quote_date", utc_date(F.col("created_at")))
        .withColumn("quote_month", F.trunc(F.col("quote_date"), "month"))
        .withColumn("is_won", F.col("status") == WON)
        .withColumn("revenue_leak_usd", revenue_leak(
            F.col("is_won"), violated, F.col("minimum_cfo_approved_price_usd"), price))
    )


def margin_target_scenarios(fact: DataFrame, shifts: Sequence[float] = (-0.02, 0.0, 0.02, 0.05),
                            policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Violations and revenue leak per category if all target margins moved by each of ``shifts``.

    Every quote is read once: the scenarios are further measures of one aggregation, not copies of the rows.
    """
    def judged(shift: float) -> Column:
        target = F.col("cfo_target_gross_margin_pct") + shift
        violated = is_below_target(F.col("actual_gross_margin_pct"), target, policy)
        leak = revenue_leak(F.col("is_won"), violated, price_floor(F.col("estimated_total_cost_usd"), target), F.col("quoted_price_usd"))
        return F.struct(
            F.lit(float(shift)).alias("target_shift"), F.count(F.lit(1)).alias("total_quotes"), F.count(F.when(violated, 1)).alias("margin_violation_quotes"),
            F.count(F.when(violated & F.col("is_won"), 1)).alias("won_margin_violation_deals"),
            F.count(F.when(violated & ~F.col("calculated_is_margin_violated"), 1)).alias("newly_violating_quotes"), F.sum(leak).alias("revenue_leak_usd"))

    scenarios = fact.groupBy("category").agg(F.array(*map(judged, shifts)).alias("s")).select("category", F.inline("s"))
    return scenarios.select("target_shift", "category", *scenarios.columns[2:])


def quote_fact(margins: DataFrame) -> DataFrame:
    """The 32-column quote fact: margins without the stored violation flag."""
    return margins.select(*FACT_COLUMNS)


# DuckDB SQL of the margin layer and the fact, used to test the Spark code. ``FACT_CTES`` is a
# WITH clause defining staged_products, staged_quotes, quote_margins and quote_fact.
def _fact_ctes() -> str:
    from quotelens.operators.staging import STAGED_PRODUCTS_SQL, STAGED_QUOTES_SQL

    return f"""
WITH staged_products AS ({STAGED_PRODUCTS_SQL}),
staged_quotes AS ({STAGED_QUOTES_SQL}),
costed AS (
  SELECT q.quote_id, q.created_at, q.customer_name, q.product_id, q.requested_quantity,
         q.spot_material_surcharge_pct, q.quote_lead_time_days, q.created_by,
         q.quoted_price_usd, q.is_margin_violated, q.status, q.quote_method,
         q.response_speed_band, p.product_name, p.category, p.base_material,
         p.raw_material_cost_usd, p.estimated_labor_hours, p.labor_rate_hourly_usd,
         p.cfo_target_gross_margin_pct, p.standard_unit_cost_usd,
         p.raw_material_cost_usd * (1 + q.spot_material_surcharge_pct)
           + p.estimated_labor_hours * p.labor_rate_hourly_usd AS actual_unit_cost_usd
  FROM staged_quotes q JOIN staged_products p ON q.product_id = p.product_id
),
totals AS (
  SELECT *, actual_unit_cost_usd * requested_quantity AS estimated_total_cost_usd FROM costed
),
priced AS (
  SELECT *,
         estimated_total_cost_usd / nullif(1 - cfo_target_gross_margin_pct, 0)
           AS minimum_cfo_approved_price_usd,
         (quoted_price_usd - estimated_total_cost_usd) / nullif(quoted_price_usd, 0)
           AS actual_gross_margin_pct
  FROM totals
),
flagged AS (
  SELECT *,
         actual_gross_margin_pct - cfo_target_gross_margin_pct AS margin_variance_pct,
         actual_gross_margin_pct < cfo_target_gross_margin_pct - 0.000001
           AS calculated_is_margin_violated
  FROM priced
),
quote_margins AS (
  SELECT *,
         CAST(timezone('UTC', created_at) AS DATE) AS quote_date,
         CAST(date_trunc('month', CAST(timezone('UTC', created_at) AS DATE)) AS DATE) AS quote_month,
         status = 'Won' AS is_won,
         is_margin_violated = calculated_is_margin_violated AS is_violation_flag_consistent,
         CASE WHEN calculated_is_margin_violated THEN 'Violation'
              WHEN actual_gross_margin_pct < cfo_target_gross_margin_pct + 0.02 THEN 'At Target'
              ELSE 'Above Target' END AS margin_governance_status,
         CASE WHEN status = 'Won' AND calculated_is_margin_violated
              THEN CASE WHEN minimum_cfo_approved_price_usd IS NULL THEN NULL
                        ELSE round(CASE WHEN minimum_cfo_approved_price_usd - quoted_price_usd > 0
                                        THEN minimum_cfo_approved_price_usd - quoted_price_usd
                                        ELSE 0 END, 2) END
              ELSE 0 END AS revenue_leak_usd
  FROM flagged
),
quote_fact AS (
  SELECT {", ".join(FACT_COLUMNS)} FROM quote_margins
)
"""


FACT_CTES = _fact_ctes()
QUOTE_FACT_SQL = FACT_CTES + "SELECT * FROM quote_fact"


def _rechecked(material: pd.Series, surcharge: pd.Series, hours: pd.Series, rate: pd.Series, quantity: pd.Series,
               target: pd.Series, price: pd.Series, tolerance: pd.Series) -> pd.DataFrame:
    def decimals(column: pd.Series) -> list[Decimal | None]:
        return [Decimal(repr(v)) if v is not None and isfinite(v) else None for v in column.astype(object).tolist()]

    def published(value: Decimal | None) -> Decimal | None:
        return value.quantize(Decimal("1e-9"), ROUND_HALF_UP) if value is not None and abs(value) < Decimal("1e28") else None

    rows = []
    with localcontext(prec=2000):  # holds every digit of sums and products of doubles
        for m, s, h, r, q, t, p, tol in zip(*map(decimals, (material, surcharge, hours, rate, quantity, target, price, tolerance))):
            total = None if None in (m, s, h, r, q) else (m * (1 + s) + h * r) * q
            floor = None if total is None or t is None or t == 1 else total / (1 - t)
            fair = None not in (total, t, p) and p > 0 and p - total >= (t - tol) * p
            rows.append((published(total), published(floor), fair))
    return pd.DataFrame(rows, columns=["total_cost_usd", "minimum_cfo_approved_price_usd", "is_margin_compliant"])


def check_proposed_prices(fact: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Recheck each quote's price against the CFO floor in exact decimal arithmetic.

    Doubles count as their shortest decimal form (0.08 is exactly 0.08). Their products can need
    far more digits than Spark's decimals have, so this one check runs on Arrow batches in Python.
    Amounts are rounded half away from zero to 9 decimals, and NULL from 1e28 on. A NULL or
    non-finite input, or a price of 0 or below, is never compliant.
    """
    inputs = ("raw_material_cost_usd", "spot_material_surcharge_pct", "estimated_labor_hours", "labor_rate_hourly_usd",
              "requested_quantity", "cfo_target_gross_margin_pct", "quoted_price_usd")
    schema = "total_cost_usd decimal(38,9), minimum_cfo_approved_price_usd decimal(38,9), is_margin_compliant boolean"
    recheck = F.pandas_udf(_rechecked, schema)
    return fact.select("quote_id", recheck(*inputs, F.lit(policy.margin_tolerance)).alias("r")).select("quote_id", "r.*")
