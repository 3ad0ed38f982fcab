"""Cost, price-floor and margin formulas of the CFO pricing policy.

Every formula keeps NULL operands NULL and never raises: divisions use ``try_divide`` so a
zero price or a target of exactly 1 yields NULL rather than an error under ANSI mode.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotelens.functions.text import strip_blanks
from quotelens.policy import DEFAULT_POLICY, Policy

# Reporting labels of the quote-analytics model.
WON, LOST, UNKNOWN = "Won", "Lost", "Unknown"
AUTOMATED, MANUAL = "AI-Automated", "Manual"
INSTANT, MIDDLE_BAND, SLOW_BAND = "Instant", "1.5-3.0 Days", "Over 3.0 Days"
VIOLATION, AT_TARGET, ABOVE_TARGET = "Violation", "At Target", "Above Target"


def normalize_status(status: Column) -> Column:
    """WON -> Won, LOST -> Lost after trimming and upper-casing; anything else is Unknown."""
    key = F.upper(strip_blanks(status))
    return F.when(key == "WON", WON).when(key == "LOST", LOST).otherwise(UNKNOWN)


def quote_method(created_by: Column, lead_days: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    """Automated only when the (trimmed) creator is the automated service and lead time is 0."""
    automated = (created_by == policy.automated_creator) & (lead_days == 0)
    return F.when(automated, AUTOMATED).otherwise(MANUAL)


def response_speed_band(lead_days: Column) -> Column:
    """0 -> Instant; at most 3 (negatives too) -> middle band; otherwise, NULL included, slow."""
    return F.when(lead_days == 0, INSTANT).when(lead_days <= 3, MIDDLE_BAND).otherwise(SLOW_BAND)


def round_cents(value: Column | str, digits: int = 2) -> Column:
    """Round half away from zero on the scaled value, ``round(x * 10^d) / 10^d``.

    Scaling first makes a sum that lands a hair under a half cent (45995.494999999995) round
    the way the SQL reporting engines round it, instead of by its shortest decimal text.
    """
    col = F.col(value) if isinstance(value, str) else value
    scale = float(10 ** digits)
    return F.round(col * F.lit(scale)) / F.lit(scale)


def exact(value: Column | str) -> Column:
    """A double as a fixed-scale decimal, so sums do not depend on the order of addition.

    Sums and means that are published rounded go through this: on a cluster the order in
    which partial sums meet changes from run to run, and a total that lands on a half cent
    must round the same way every time.
    """
    col = F.col(value) if isinstance(value, str) else value
    return col.try_cast("decimal(38,10)")


def exact_total(value: Column | str, total: Callable[[Column], Column] = F.sum, digits: int = 2) -> Column:
    """Rounded ``total`` (a sum or mean) over exact decimals, as a double.

    Values that no such decimal holds (not a number, infinite or very large) are not left out: with
    any of them the total is that of the doubles.
    """
    col = F.col(value) if isinstance(value, str) else value
    beyond = F.max(col.isNotNull() & exact(col).isNull())
    return F.when(beyond, total(col)).otherwise(F.round(total(exact(col)), digits).cast("double"))


def round_exact(value: Column | str, digits: int = 2) -> Column:
    """Round a decimal aggregate half away from zero and publish it as a double."""
    col = F.col(value) if isinstance(value, str) else value
    return F.round(col, digits).cast("double")


def standard_unit_cost(material: Column, hours: Column, rate: Column) -> Column:
    return round_cents(material + hours * rate)


def unit_cost(material: Column, surcharge: Column, hours: Column, rate: Column) -> Column:
    """Material with the spot surcharge applied, plus labor."""
    return material * (F.lit(1.0) + surcharge) + hours * rate


def price_floor(total_cost: Column, target: Column) -> Column:
    """Lowest price meeting the target margin: cost / (1 - target); NULL at target 1."""
    return F.try_divide(total_cost, F.lit(1.0) - target)


def gross_margin(price: Column, total_cost: Column) -> Column:
    """(price - cost) / price; NULL at price 0."""
    return F.try_divide(price - total_cost, price)


def is_below_target(margin: Column, target: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    return margin < target - F.lit(policy.margin_tolerance)


def governance_status(violated: Column, margin: Column, target: Column,
                      policy: Policy = DEFAULT_POLICY) -> Column:
    """Violation, At Target (within the band above target) or Above Target (NULL included)."""
    return (
        F.when(violated, VIOLATION)
        .when(margin < target + F.lit(policy.at_target_band), AT_TARGET)
        .otherwise(ABOVE_TARGET)
    )


def revenue_leak(is_won: Column, violated: Column, floor: Column, price: Column) -> Column:
    """Money left below the floor on won violations, rounded to cents; 0 for other quotes.

    A NULL floor keeps the leak NULL (``greatest`` alone would skip the NULL and report 0).
    """
    leak = F.when(floor.isNull() | price.isNull(), F.lit(None).cast("double")).otherwise(
        round_cents(F.greatest(floor - price, F.lit(0.0)))
    )
    return F.when(is_won & violated, leak).otherwise(F.lit(0.0))


def is_finite(col: Column) -> Column:
    """True for a number that is neither NULL, NaN nor infinite."""
    return col.isNotNull() & ~F.isnan(col) & (F.abs(col) != F.lit(float("inf")))
