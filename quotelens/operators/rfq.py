"""Request-for-quote intake: validation, identity, duplicate classes, pricing and decisions.

Each function takes a table of delivered requests, so one plan prices and decides a whole
inbox. The product master is a small dimension joined by exact id; the planner broadcasts it
when its size estimate allows and shuffles otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelens.functions import jsonx
from quotelens.functions.pricing import gross_margin, is_finite, price_floor
from quotelens.policy import DEFAULT_POLICY, Policy

# The closed request schema: the nine keys every RFQ must carry, and nothing else.
RFQ_KEYS = (
    "rfq_id", "customer_name", "product_id", "requested_quantity", "spot_material_surcharge_pct",
    "requested_delivery_date", "requested_discount_pct", "sales_rep", "request_channel",
)
REQUEST_CHANNELS = ("webhook", "manual_test")
RFQ_ID_PATTERN = r"\ARFQ-[0-9]{4}-[0-9]{5}\z"
PRODUCT_ID_PATTERN = r"\A[A-Z0-9-]{3,40}\z"
DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

VALIDATION_COLUMNS = [
    "message_id", "is_valid", "rfq_id", "customer_name", "product_id", "requested_quantity",
    "spot_material_surcharge_pct", "requested_delivery_date", "requested_discount_pct",
    "sales_rep", "request_channel", "error_codes",
]

FAILED_CLOSED = "FAILED_CLOSED"
REVIEW_MARGIN = "REVIEW_REQUIRED_CFO_MARGIN"
REVIEW_QUANTITY = "REVIEW_REQUIRED_HIGH_QUANTITY"
REVIEW_DISCOUNT = "REVIEW_REQUIRED_DISCOUNT"
PENDING = "PENDING_HUMAN_APPROVAL"
NEW, DUPLICATE, CONFLICT = "NEW", "DUPLICATE", "REVIEW_REQUIRED_DUPLICATE_CONFLICT"


def _between(value: Column, low: float, high: float) -> Column:
    return F.coalesce((value >= F.lit(low)) & (value <= F.lit(high)), F.lit(False))


def _text_length_ok(value: Column, low: int, high: int) -> Column:
    return F.coalesce(F.length(value).between(low, high), F.lit(False))


def validate_rfqs(inbox: DataFrame, policy: Policy = DEFAULT_POLICY, keep: Sequence[str] = ()) -> DataFrame:
    """Check every payload against the closed nine-field schema; typed fields for valid rows.

    Strings are not trimmed, and numbers given as strings fail. A quantity must be a whole number,
    however it is written (``30``, ``30.0`` and ``3e1`` are the same). ``error_codes`` lists every
    rule a payload breaks.
    The payload is parsed once per row (a projection of its own) and every rule reads the
    parsed columns. ``keep`` names columns of the inbox to carry along.
    """
    parsed = jsonx.with_computed(inbox.select("message_id", "payload", *(F.col(c).alias(f"_k_{c}") for c in keep)), {
        "_obj": jsonx.whole_json_object(F.col("payload")),
        "_keys": F.json_object_keys(F.col("payload")),
        # A payload that repeats a key is invalid, but still names its request.
        "_named": jsonx.last_value(jsonx.object_entries(F.col("payload")), "rfq_id"),
    })
    kept = [f"_k_{c}" for c in keep]
    fields = parsed.select(
        "message_id", *kept, "_obj", "_keys", "_named",
        *[jsonx.field(F.col("_obj"), k).alias(f"_v_{k}") for k in RFQ_KEYS],
    ).select(
        "message_id", *kept, "_obj", "_keys",
        F.when(jsonx.is_json_string(F.col("_named")), jsonx.as_string(F.col("_named"))).alias("_rfq_id"),
        *[F.col(f"_v_{k}") for k in RFQ_KEYS],
        *[jsonx.json_type(F.col(f"_v_{k}")).alias(f"_t_{k}") for k in RFQ_KEYS],
        *[jsonx.as_string(F.col(f"_v_{k}")).alias(f"_s_{k}") for k in RFQ_KEYS],
    )
    v = {k: F.col(f"_v_{k}") for k in RFQ_KEYS}
    t = {k: F.col(f"_t_{k}") for k in RFQ_KEYS}
    s = {k: F.col(f"_s_{k}") for k in RFQ_KEYS}

    def is_string(k: str) -> Column:
        return F.coalesce(t[k] == "STRING", F.lit(False))

    integers = ("BIGINT", "INT", "SMALLINT", "TINYINT")

    def is_number(k: str) -> Column:
        return F.coalesce(t[k].isin(*integers, "DOUBLE", "FLOAT") | t[k].startswith("DECIMAL("), F.lit(False))

    # The parser drops trailing zeros of decimals, and keeps numbers with an exponent as doubles.
    quantity_type = t["requested_quantity"]
    quantity_whole = (quantity_type.isin(*integers) | quantity_type.rlike(r"^DECIMAL\([0-9]+,0\)$")
                      | ((quantity_type == "DOUBLE") & (jsonx.as_double(v["requested_quantity"]) % 1 == 0)))
    quantity = F.when(quantity_whole, F.try_variant_get(v["requested_quantity"], "$", "bigint"))
    surcharge = F.when(is_number("spot_material_surcharge_pct"), jsonx.as_double(v["spot_material_surcharge_pct"]))
    discount = F.when(is_number("requested_discount_pct"), jsonx.as_double(v["requested_discount_pct"]))
    date_text = F.when(is_string("requested_delivery_date"), s["requested_delivery_date"])
    delivery = F.when(F.coalesce(date_text.rlike(DATE_PATTERN), F.lit(False)),
                      F.try_to_date(date_text, "yyyy-MM-dd"))

    typed = fields.select(
        "message_id", *kept, "_obj", "_keys", "_rfq_id", *[t[k] for k in RFQ_KEYS], *[s[k] for k in RFQ_KEYS],
        quantity.alias("_quantity"), surcharge.alias("_surcharge"), discount.alias("_discount"),
        delivery.alias("_delivery"),
    )

    def string_rule(key: str, ok: Column) -> Column:
        return is_string(key) & F.coalesce(ok, F.lit(False))

    rules = [
        ("INVALID_JSON_OBJECT", F.col("_obj").isNotNull()),
        ("KEY_SET_MISMATCH", F.coalesce(
            F.array_sort(F.col("_keys")) == F.array_sort(F.array(*[F.lit(k) for k in RFQ_KEYS])), F.lit(False))),
        ("INVALID_RFQ_ID", string_rule("rfq_id", s["rfq_id"].rlike(RFQ_ID_PATTERN))),
        ("INVALID_CUSTOMER_NAME", string_rule("customer_name", _text_length_ok(s["customer_name"], 1, 120))),
        ("INVALID_PRODUCT_ID", string_rule("product_id", s["product_id"].rlike(PRODUCT_ID_PATTERN))),
        ("INVALID_QUANTITY", _between(F.col("_quantity"), policy.quantity_min, policy.quantity_max)),
        ("INVALID_SURCHARGE", _between(F.col("_surcharge"), policy.surcharge_min, policy.surcharge_max)),
        ("INVALID_DELIVERY_DATE", F.col("_delivery").isNotNull()),
        ("INVALID_DISCOUNT", _between(F.col("_discount"), policy.discount_min, policy.discount_max)),
        ("INVALID_SALES_REP", string_rule("sales_rep", _text_length_ok(s["sales_rep"], 1, 120))),
        ("INVALID_REQUEST_CHANNEL", string_rule("request_channel", s["request_channel"].isin(*REQUEST_CHANNELS))),
    ]
    errors = F.array_compact(F.array(*[F.when(~ok, F.lit(code)) for code, ok in rules]))
    valid = F.size(F.col("error_codes")) == 0

    def typed_value(value: Column) -> Column:
        return F.when(F.col("is_valid"), value)

    return (
        jsonx.with_computed(typed, {"error_codes": errors})
        .withColumn("is_valid", valid)
        .select(
            "message_id", "is_valid",
            F.col("_rfq_id").alias("rfq_id"),
            typed_value(s["customer_name"]).alias("customer_name"),
            typed_value(s["product_id"]).alias("product_id"),
            typed_value(F.col("_quantity")).alias("requested_quantity"),
            typed_value(F.col("_surcharge")).alias("spot_material_surcharge_pct"),
            typed_value(F.col("_delivery")).alias("requested_delivery_date"),
            typed_value(F.col("_discount")).alias("requested_discount_pct"),
            typed_value(s["sales_rep"]).alias("sales_rep"),
            typed_value(s["request_channel"]).alias("request_channel"),
            "error_codes", *(F.col(f"_k_{c}").alias(c) for c in keep),
        )
    )


def payload_hash(payload: Column) -> Column:
    """Lower-case hex SHA-256 of the payload's UTF-8 bytes exactly as received."""
    return F.sha2(payload.cast("binary"), 256)


def quote_id_for(rfq_id: Column, hash_: Column, version: Column) -> Column:
    """Deterministic quote id bound to the request id, payload hash and calculation version."""
    digest = F.sha2(F.concat_ws("|", rfq_id, hash_, version), 256)
    return F.concat(F.lit("Q-"), F.substring(rfq_id, 5, 10), F.lit("-"), F.substring(digest, 1, 16))


def identified_requests(inbox: DataFrame, policy: Policy = DEFAULT_POLICY, keep: Sequence[str] = ()) -> DataFrame:
    """Every message validated, with its payload hash, calculation version and quote id.

    All later steps work on these rows, so the inbox is read and parsed once and never joined to itself.
    """
    hashed = inbox.withColumn("payload_hash", payload_hash(F.col("payload")))
    return (
        validate_rfqs(hashed, policy, ("payload_hash", *keep))
        .withColumn("calculation_version", F.lit(policy.calculation_version))
        .withColumn("quote_id", quote_id_for(F.col("rfq_id"), F.col("payload_hash"), F.col("calculation_version")))
    )


def rfq_identity(inbox: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Hash, version and quote id of every valid message."""
    return identified_requests(inbox, policy).where("is_valid").select(
        "message_id", "rfq_id", "payload_hash", "calculation_version", "quote_id")


def first_requests(requests: DataFrame) -> DataFrame:
    """The first valid message of each rfq_id by (received_at, message_id), with all its columns.

    ``min_by`` aggregates with a map-side partial step, so an rfq_id carrying a large share of
    the deliveries is reduced before the shuffle instead of landing whole in one window task.
    """
    values = F.struct(*(c for c in requests.columns if c != "rfq_id"))
    firsts = requests.where("is_valid").groupBy("rfq_id").agg(F.min_by(values, F.struct("received_at", "message_id")).alias("first"))
    return firsts.select("rfq_id", "first.*")


def classify_duplicates(requests: DataFrame, stored_firsts: DataFrame | None = None) -> DataFrame:
    """``requests`` with the class of each valid message: NEW for the first of an rfq_id, DUPLICATE for a
    later byte-identical one, REVIEW_REQUIRED_DUPLICATE_CONFLICT for a later different one.

    ``requests`` has message_id, rfq_id, is_valid, payload_hash, received_at and decision_code.
    ``stored_firsts`` (rfq_id, message_id, payload_hash, received_at, request_status) are first
    deliveries from earlier runs; they outrank anything in this batch, so replays never change a
    stored class. ``first_code`` is the decision of the first message, ``first_stored`` whether it
    comes from an earlier run.
    """
    candidates = requests.where("is_valid").select(
        "rfq_id", "message_id", "payload_hash", "received_at", F.col("decision_code").alias("code"), F.lit(False).alias("stored"))
    if stored_firsts is not None:
        candidates = stored_firsts.select(
            "rfq_id", "message_id", "payload_hash", "received_at", F.col("request_status").alias("code"), F.lit(True).alias("stored"),
        ).unionByName(candidates)
    order = F.struct(~F.col("stored"), "received_at", "message_id")
    firsts = candidates.groupBy("rfq_id").agg(F.min_by(F.struct("message_id", "payload_hash", "code", "stored"), order).alias("_first"))
    cls = F.when(F.col("is_valid"), F.when(F.col("message_id") == F.col("_first.message_id"), NEW)
                 .when(F.col("payload_hash") == F.col("_first.payload_hash"), DUPLICATE).otherwise(CONFLICT))
    return requests.join(firsts, "rfq_id", "left").withColumns({
        "duplicate_class": cls, "first_message_id": F.col("_first.message_id"), "first_code": F.col("_first.code"),
        "first_stored": F.col("_first.stored")}).drop("_first")


PRICING_COLUMNS = [
    "message_id", "rfq_id", "product_id", "product_found", "product_name", "category",
    "raw_material_cost_usd", "estimated_labor_hours", "labor_rate_hourly_usd",
    "cfo_target_gross_margin_pct", "material_cost_usd", "labor_cost_usd", "unit_cost_usd",
    "total_cost_usd", "minimum_cfo_approved_price_usd", "proposed_quote_price_usd",
    "realized_gross_margin_pct", "is_margin_compliant",
]

RAW_PRODUCT_COLUMNS = [
    "product_id", "product_name", "category", "raw_material_cost_usd", "estimated_labor_hours",
    "labor_rate_hourly_usd", "cfo_target_gross_margin_pct",
]


def with_pricing(requests: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Cost, floor, proposed price (= floor), realized margin and compliance, unrounded."""
    target = F.col("cfo_target_gross_margin_pct")
    material = F.col("raw_material_cost_usd") * (F.lit(1.0) + F.col("spot_material_surcharge_pct"))
    labor = F.col("estimated_labor_hours") * F.col("labor_rate_hourly_usd")
    return (
        requests
        .withColumn("material_cost_usd", material)
        .withColumn("labor_cost_usd", labor)
        .withColumn("unit_cost_usd", F.col("material_cost_usd") + F.col("labor_cost_usd"))
        .withColumn("total_cost_usd", F.col("unit_cost_usd") * F.col("requested_quantity"))
        .withColumn("minimum_cfo_approved_price_usd", price_floor(F.col("total_cost_usd"), target))
        .withColumn("proposed_quote_price_usd", F.col("minimum_cfo_approved_price_usd"))
        .withColumn("realized_gross_margin_pct",
                    gross_margin(F.col("proposed_quote_price_usd"), F.col("total_cost_usd")))
        .withColumn("is_margin_compliant",
                    F.col("realized_gross_margin_pct") >= target - F.lit(policy.margin_tolerance))
    )


def price_rfqs(validated: DataFrame, products: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """One row per valid message and raw product row with its exact id; unmatched messages
    keep one row with ``product_found`` false."""
    catalog = products.select(*RAW_PRODUCT_COLUMNS).withColumn("_found", F.lit(True))
    joined = validated.where("is_valid").join(catalog, "product_id", "left")
    return with_pricing(joined.withColumn("product_found", F.coalesce(F.col("_found"), F.lit(False))),
                        policy).select(*PRICING_COLUMNS)


def decision_ladder(policy: Policy = DEFAULT_POLICY) -> Column:
    """The ordered fail-closed ladder over one priced request (first matching rule wins)."""
    target = F.col("cfo_target_gross_margin_pct")
    quantity = F.col("requested_quantity")
    surcharge = F.col("spot_material_surcharge_pct")
    discount = F.col("requested_discount_pct")
    margin = F.col("realized_gross_margin_pct")
    numbers_ok = reduce(lambda a, b: a & b, [is_finite(F.col(c)) for c in (
        "material_cost_usd", "labor_cost_usd", "unit_cost_usd", "total_cost_usd",
        "minimum_cfo_approved_price_usd", "realized_gross_margin_pct")])
    fail = (
        ~F.coalesce(F.col("is_valid"), F.lit(False))
        | (F.coalesce(F.col("product_matches"), F.lit(0)) != 1)
        | ~_between(quantity, policy.quantity_min, policy.quantity_max)
        | ~_between(surcharge, policy.surcharge_min, policy.surcharge_max)
        | ~_between(discount, policy.discount_min, policy.discount_max)
        | ~F.coalesce(target <= 1, F.lit(False))
        | ~F.coalesce(numbers_ok, F.lit(False))
    )
    return (
        F.when(fail, FAILED_CLOSED)
        .when(margin < target - F.lit(policy.margin_tolerance), REVIEW_MARGIN)
        .when(quantity >= policy.high_quantity, REVIEW_QUANTITY)
        .when(discount > 0, REVIEW_DISCOUNT)
        .otherwise(PENDING)
    )


def single_products(products: DataFrame) -> DataFrame:
    """One row per product id with the number of its listings, so a join never multiplies requests."""
    return products.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("product_matches"),
        F.first(F.struct(*RAW_PRODUCT_COLUMNS[1:])).alias("_p"),
    ).select("product_id", "product_matches", "_p.*")


def decide_rfqs(validated: DataFrame, products: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Decision code for every message, valid or not, plus the pricing it was based on.

    A message whose product id is listed twice fails closed.
    """
    priced = with_pricing(validated.join(single_products(products), "product_id", "left"), policy)
    return priced.withColumn("decision_code", decision_ladder(policy)).withColumn(
        "calculation_version", F.lit(policy.calculation_version))


def decided_requests(inbox: DataFrame, products: DataFrame, policy: Policy = DEFAULT_POLICY,
                     keep: Sequence[str] = ("received_at", "workflow_execution_id")) -> DataFrame:
    """Every message validated, identified, priced and decided on its own, in one pass over the inbox."""
    return decide_rfqs(identified_requests(inbox, policy, keep), products, policy)


def final_code() -> Column:
    """Decision of a classified message: invalid ones fail closed, a duplicate takes the decision of its
    first message, and a conflicting resubmission is routed to review."""
    return (F.when(~F.col("is_valid"), F.lit(FAILED_CLOSED))
            .when(F.col("duplicate_class") == CONFLICT, F.lit(CONFLICT)).otherwise(F.col("first_code")))


def batch_decisions(classified: DataFrame) -> DataFrame:
    """One decision per message of ``classify_duplicates``, with NULL hash and class where it is invalid."""
    return classified.select(
        "message_id", "rfq_id", F.when(F.col("is_valid"), F.col("payload_hash")).alias("payload_hash"),
        "duplicate_class", final_code().alias("decision_code"), "calculation_version")


def late_arrivals(inbox: DataFrame, threshold_seconds: int = 3600) -> DataFrame:
    """Per UTC arrival day: deliveries more than an hour after sending, all deliveries, and the
    worst delay in whole seconds."""
    from quotelens.operators.margins import utc_date

    delay_micros = F.unix_micros("received_at") - F.unix_micros("sent_at")
    late = delay_micros > F.lit(threshold_seconds * 1_000_000)
    return (
        inbox.select(utc_date(F.col("received_at")).alias("received_date"), delay_micros.alias("d"),
                     late.alias("late"))
        .groupBy("received_date")
        .agg(F.count(F.when(F.col("late"), 1)).alias("late_messages"),
             F.count(F.lit(1)).alias("all_messages"),
             F.max("d").alias("_max"))
        .where(F.col("late_messages") > 0)
        .select("received_date", "late_messages", "all_messages",
                F.floor(F.col("_max") / F.lit(1_000_000)).cast("bigint").alias("max_delay_seconds"))
    )


# DuckDB SQL of the late-arrival report; used to test the Spark code.
LATE_ARRIVALS_SQL = """
SELECT received_date,
       count(*) FILTER (WHERE delay_us > 3600000000) AS late_messages,
       count(*) AS all_messages,
       CAST(floor(max(delay_us) / 1000000) AS BIGINT) AS max_delay_seconds
FROM (SELECT CAST(timezone('UTC', received_at) AS DATE) AS received_date,
             epoch_us(received_at) - epoch_us(sent_at) AS delay_us
      FROM rfq_inbox)
GROUP BY received_date
HAVING count(*) FILTER (WHERE delay_us > 3600000000) > 0
"""


def customer_resubmissions(classified: DataFrame) -> DataFrame:
    """Per customer of valid requests: RFQs, deliveries, idempotent re-deliveries and
    conflicting resubmissions under an RFQ id already used, to spot clients that re-send
    changed requests (the customer is the one named in each delivery)."""
    return (
        classified.where("is_valid").groupBy("customer_name")
        .agg(
            F.count_distinct("rfq_id").alias("rfqs"),
            F.count(F.lit(1)).alias("deliveries"),
            F.count(F.when(F.col("duplicate_class") == DUPLICATE, 1)).alias("duplicate_deliveries"),
            F.count(F.when(F.col("duplicate_class") == CONFLICT, 1)).alias("conflicting_resubmissions"),
        )
    )
