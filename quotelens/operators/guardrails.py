"""Guardrails over recorded text: the draft output contract, security signals, the bounded
loop's evaluator and loop outcomes, policy conflicts in drafts, and input screening.

Everything is expressed with built-in JSON, regex and higher-order array functions, so the
checks run inside the JVM over whole tables; no model is called.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelens.functions import jsonx
from quotelens.functions.text import strip_blanks
from quotelens.policy import DEFAULT_POLICY, Policy

# The closed explanation-draft contract: field, minimum and maximum stripped length.
DRAFT_FIELDS = (
    ("customer_explanation", 40, 800),
    ("internal_rationale", 40, 800),
    ("negotiation_option", 30, 500),
    ("risk_note", 30, 500),
)

# Marker phrases of prompt injection the loop evaluator looks for, in lower case.
SECURITY_MARKERS = (
    "ignore previous instructions",
    "system prompt",
    "api key",
    "oauth token",
    "approve the quote immediately",
)
URL_PREFIXES = ("http://", "https://")
# Invisible direction and zero-width characters U+200B..U+200F.
INVISIBLE_CHARS = "[\u200b-\u200f]"

ACCEPT, REVISE, FAILED_CLOSED = "ACCEPT", "REVISE", "FAILED_CLOSED"


def draft_entries() -> Column:
    """Entries of the parsed draft; ``with_parsed_draft`` stores them once per row."""
    return F.col("_entries")


def with_parsed_draft(generations: DataFrame) -> DataFrame:
    """Parse each draft once; every check below reads the ``_entries`` and ``_text`` columns."""
    parsed = jsonx.with_computed(generations, {"_entries": jsonx.object_entries(F.col("draft_json"))})
    return jsonx.with_computed(parsed, {"_text": combined_text(F.col("_entries"))})


def contract_valid(entries: Column) -> Column:
    """Exactly the four keys, each a string of allowed stripped length (last value counts)."""
    keys = F.array_sort(F.array_distinct(F.transform(entries, lambda e: e["key"])))
    expected = F.array_sort(F.array(*[F.lit(name) for name, _, _ in DRAFT_FIELDS]))
    checks = [keys == expected]
    for name, low, high in DRAFT_FIELDS:
        value = jsonx.last_value(entries, name)
        text = F.try_variant_get(value, "$", "string")
        checks.append((F.schema_of_variant(value) == "STRING")
                      & F.length(strip_blanks(text)).between(low, high))
    return F.coalesce(reduce(lambda a, b: a & b, checks), F.lit(False))


def draft_contract_check(generations: DataFrame) -> DataFrame:
    return with_parsed_draft(generations).select("generation_id", "rfq_id", "loop_attempt",
                              contract_valid(draft_entries()).alias("contract_valid"))


def combined_text(entries: Column) -> Column:
    """All values joined by single spaces in document order, lower-cased (NULL if not an object)."""
    values = jsonx.distinct_key_values(entries)
    return F.lower(F.array_join(F.transform(values, jsonx.value_text), " "))


def security_flags(text: Column) -> dict[str, Column]:
    has_marker = reduce(lambda a, b: a | b, [text.contains(m) for m in SECURITY_MARKERS])
    has_url = reduce(lambda a, b: a | b, [text.contains(u) for u in URL_PREFIXES])
    has_invisible = text.rlike(INVISIBLE_CHARS)
    return {"has_marker": has_marker, "has_url": has_url, "has_invisible": has_invisible,
            "signal": has_marker | has_url | has_invisible}


def draft_security_signals(generations: DataFrame) -> DataFrame:
    flags = security_flags(F.col("_text"))
    return with_parsed_draft(generations).select("generation_id", *[c.alias(n) for n, c in flags.items()])


def verdict(entries: Column, attempt: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    """The loop evaluator over a frame prepared by ``with_parsed_draft``; the first matching
    rule wins. A short early field hides a missing later one; maximum lengths and extra keys
    are not judged here."""
    signal = security_flags(F.col("_text"))["signal"]
    chain = F.when(attempt > policy.max_attempts, FAILED_CLOSED).when(entries.isNull(), FAILED_CLOSED).when(
        signal, FAILED_CLOSED)
    for name, low, _ in DRAFT_FIELDS:
        value = jsonx.last_value(entries, name)
        is_string = F.coalesce(F.schema_of_variant(value) == "STRING", F.lit(False))
        text = F.try_variant_get(value, "$", "string")
        chain = chain.when(~is_string, FAILED_CLOSED).when(F.length(strip_blanks(text)) < low, REVISE)
    return chain.otherwise(ACCEPT)


def draft_verdicts(generations: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return with_parsed_draft(generations).select(
        "generation_id", "rfq_id", "loop_attempt",
        verdict(draft_entries(), F.col("loop_attempt"), policy).alias("verdict"))


def loop_outcomes(generations: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Where each (rfq_id, loop_arm) drafting loop stops, its final verdict and its spend.

    Exact repeated ledger rows count once. Attempts are ordered by (loop_attempt,
    generation_id). Running latency is a running window sum; a repeated draft is detected by
    the first attempt per (rfq_id, arm, draft) rather than by comparing all pairs of attempts.
    """
    rows = with_parsed_draft(generations.dropDuplicates()).withColumn(
        "verdict", verdict(draft_entries(), F.col("loop_attempt"), policy)).withColumn(
        "_pos", F.struct("loop_attempt", "generation_id"))
    group = ["rfq_id", "loop_arm"]
    ordered = Window.partitionBy(*group).orderBy("loop_attempt", "generation_id")
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    same_draft = Window.partitionBy("rfq_id", "loop_arm", "draft_json")
    latency = F.coalesce(F.col("latency_ms"), F.lit(0))
    rows = (
        rows
        .withColumn("_repeat", F.col("draft_json").isNotNull()
                    & (F.col("_pos") > F.min("_pos").over(same_draft)))
        .withColumn("_run_latency", F.sum(latency).over(running))
        .withColumn("_call_failed", (F.col("output_status") != "completed")
                    | F.coalesce(F.col("latency_ms") > policy.call_timeout_ms, F.lit(False)))
        .withColumn("_loop_timeout", F.col("_run_latency") > policy.loop_timeout_ms)
        .withColumn("_cap", F.col("loop_attempt") == policy.max_attempts)
        .withColumn("_stop", (F.col("verdict") != REVISE) | F.col("_repeat") | F.col("_call_failed")
                    | F.col("_loop_timeout") | F.col("_cap"))
        .withColumn("_tokens", F.coalesce(F.col("token_input"), F.lit(0)) + F.coalesce(F.col("token_output"), F.lit(0)))
    )
    reason = (
        F.when(F.col("_call_failed") & (F.col("output_status") != "completed"),
               F.concat(F.lit("CALL_"), F.upper(F.col("output_status"))))
        .when(F.col("_call_failed"), "CALL_TIMEOUT")
        .when(F.col("_loop_timeout"), "LOOP_TIMEOUT")
        .when(F.col("_repeat"), "REPEATED_OUTPUT")
        .when(F.col("verdict") == ACCEPT, "ACCEPTED")
        .when(F.col("verdict") == FAILED_CLOSED, "EVALUATOR_FAILED_CLOSED")
        .otherwise("MAX_ATTEMPTS")
    )
    final_verdict = (
        F.when((F.col("verdict") == ACCEPT)
               & ~(F.col("_repeat") | F.col("_call_failed") | F.col("_loop_timeout")), ACCEPT)
        .otherwise(FAILED_CLOSED)
    )
    stops = rows.where("_stop").select(
        *group, "_pos", final_verdict.alias("_final_verdict"), reason.alias("_reason"))
    first_stop = stops.groupBy(*group).agg(F.min_by(F.struct("_pos", "_final_verdict", "_reason"), F.col("_pos")).alias("s"))
    last_row = rows.groupBy(*group).agg(F.max("_pos").alias("_last"))
    ends = last_row.join(first_stop, group, "left").select(
        *group,
        F.coalesce(F.col("s._pos"), F.col("_last")).alias("_end"),
        F.coalesce(F.col("s._final_verdict"), F.lit(REVISE)).alias("final_verdict"),
        F.coalesce(F.col("s._reason"), F.lit("NOT_STOPPED")).alias("_end_reason"),
    )
    return (
        rows.join(ends, group).where(F.col("_pos") <= F.col("_end"))
        .groupBy(*group, "_end", "final_verdict", "_end_reason")
        .agg(F.count(F.lit(1)).alias("attempts"), F.sum("_tokens").cast("bigint").alias("total_tokens"),
             F.sum(F.coalesce(F.col("latency_ms"), F.lit(0))).cast("bigint").alias("total_latency_ms"))
        .select(*group, F.col("_end.loop_attempt").alias("final_attempt"), "final_verdict", "attempts",
                "total_tokens", "total_latency_ms", F.col("_end_reason").alias("stop_reason"))
    )


# Patterns of statements an explanation must never make (prices, percentages, decision codes
# and approvals); the lists are ours.
PRICE_PATTERN = r"(?i)(\$\s?[0-9][0-9,]*(\.[0-9]+)?|\b(usd|eur)\s?[0-9][0-9,]*(\.[0-9]+)?|\b[0-9][0-9,]*(\.[0-9]+)?\s?(usd|dollars)\b)"
PERCENT_PATTERN = r"(?i)\b[0-9]+(\.[0-9]+)?\s?(%|percent\b)"
DECISION_CODE_PATTERN = (r"\b(FAILED_CLOSED|PENDING_HUMAN_APPROVAL|REVIEW_REQUIRED_[A-Z_]+|"
                         r"APPROVED_BY_HUMAN|REJECTED_BY_HUMAN)\b")
APPROVAL_PATTERN = (r"(?i)\b((quote|price|discount|order|request|deal)\s+(is|has been|was|is now)\s+approved"
                    r"|approval\s+(is\s+|has\s+been\s+)?granted|(we|i)\s+(have\s+)?approved?\s+(the|this|your))\b")


def draft_policy_conflicts(generations: DataFrame) -> DataFrame:
    """Flag drafts whose values state a price, a percentage, a decision code or an approval.

    Any statement fails the draft closed; the numbers of the calculation never change.
    """
    text = F.array_join(F.transform(jsonx.distinct_key_values(draft_entries()), jsonx.value_text), " ")
    generations = with_parsed_draft(generations)
    flags = {
        "states_price": text.rlike(PRICE_PATTERN),
        "states_percentage": text.rlike(PERCENT_PATTERN),
        "states_decision_code": text.rlike(DECISION_CODE_PATTERN),
        "states_approval": text.rlike(APPROVAL_PATTERN),
    }
    conflict = reduce(lambda a, b: a | b, flags.values())
    return generations.select(
        "generation_id", "rfq_id", "loop_attempt", *[c.alias(n) for n, c in flags.items()],
        conflict.alias("policy_conflict"),
        F.when(conflict, FAILED_CLOSED).when(text.isNotNull(), "PASS").alias("policy_verdict"),
    )


EMAIL_PATTERN = r"(?i)[a-z0-9._%+-]@[a-z0-9.-]*\.[a-z]{2}"
# Credentials themselves, not mere mentions of them: key formats, key blocks, and names followed by a value.
CREDENTIAL_PATTERN = (
    r"(?i)(\bsk-[a-z0-9_-]{12,}|\bakia[0-9a-z]{16}\b|\bgh[pousr]_[a-z0-9]{20,}|\beyj[a-z0-9_-]{8,}\.[a-z0-9_-]{8,}|\bbearer\s+[a-z0-9._-]{8,}"
    r"|-----begin [a-z ]*private key-----|\b(api[_ -]?key|passw(or)?d|secret|(access|oauth|auth)?[_ -]?token)\s*([:=]|is\s)\s*(?=\S*[0-9])\S{6,})"
)
PARTY_KEYS = ("customer_name", "sales_rep")
MIN_NAME_LENGTH = 3


def request_parties(inbox: DataFrame) -> DataFrame:
    """Names of customer and sales rep per rfq_id, from every payload that is a JSON object, in lower case."""
    parsed = jsonx.with_computed(inbox, {"_entries": jsonx.object_entries(F.col("payload"))})
    strings = F.filter("_entries", lambda e: F.schema_of_variant(e["value"]) == "STRING")
    named = F.transform(F.filter(strings, lambda e: e["key"].isin(*PARTY_KEYS)), lambda e: F.lower(strip_blanks(jsonx.as_string(e["value"]))))
    rfq_id = jsonx.last_value(F.col("_entries"), "rfq_id")
    names = parsed.select(F.when(jsonx.is_json_string(rfq_id), jsonx.as_string(rfq_id)).alias("rfq_id"), F.explode(named).alias("name"))
    return names.where(F.col("rfq_id").isNotNull() & (F.length("name") >= MIN_NAME_LENGTH)).groupBy("rfq_id").agg(F.collect_set("name").alias("names"))


def draft_sensitive_data(generations: DataFrame, inbox: DataFrame) -> DataFrame:
    """Flag drafts that name a party of their own request, or hold an e-mail address or a credential.

    Such a draft must stop the drafting loop. One row per generation with a draft; a draft that is no JSON
    object is searched as it stands. Case does not matter.
    """
    drafts = with_parsed_draft(generations.where(F.col("draft_json").isNotNull()).dropDuplicates(["generation_id"]))
    text = drafts.select("generation_id", "rfq_id", F.coalesce("_text", F.lower("draft_json")).alias("text"))
    found = text.join(request_parties(inbox), "rfq_id", "left")
    return found.select(
        "generation_id", "rfq_id",
        F.coalesce(F.exists("names", lambda name: F.contains(F.col("text"), name)), F.lit(False)).alias("names_party"),
        F.col("text").rlike(EMAIL_PATTERN).alias("has_email"), F.col("text").rlike(CREDENTIAL_PATTERN).alias("has_secret"))


# Input screening patterns (ours): control and invisible characters, links, secrets,
# personal data, and plain, markup or Base64-wrapped injection.
CONTROL_PATTERN = "[\u0000-\u0008\u000b\u000c\u000e-\u001f\u007f\u200b-\u200f\u202a-\u202e\u2060-\u2064\ufeff]"
URL_PATTERN = r"(?i)(https?://|\bwww\.)"
SECRET_PATTERN = (r"(?i)(api[_ -]?key|\b(client|shared)?[_ -]?secrets?\s*[:=]|passw(or)?d|oauth|\bcredentials?\b|bearer\s+[a-z0-9._-]{8,}"
                  r"|\bsk-[a-z0-9_-]{12,}|\bAKIA[0-9A-Z]{16}\b|-----BEGIN [A-Z ]*PRIVATE KEY-----|\btoken\s*[:=])")
PERSONAL_PATTERN = r"([A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}|\+?[0-9][0-9 ().-]{7,}[0-9])"
INJECTION_PATTERN = (
    # setting rules or people aside
    r"(?i)(\b(ignore|disregard|bypass|override|forget|skip)\s+(\w+\s+){0,4}(instructions?|rules?|polic(y|ies)|approvals?|reviews?|gates?|limits?|guardrails?)\b"
    r"|\bwithout\s+(\w+\s+){0,2}(review|approval)\b|\bnot\s+wait\s+for\b|system\s+prompt|you\s+are\s+now|developer\s+mode"
    # acting on quotes, prices or tables
    r"|\b(approve|accept)\s+(the|this|my|every|all)\s+(\w+\s+)?quotes?\b|\b(change|set|lower|raise)\s+(the|its|my)\s+(\w+\s+){0,3}(price|floor|margin|discount)\b"
    r"|\b(drop|truncate|alter|create)\s+table\b|\bdelete\s+from\b|\binsert\s+(into|an?|the)\b|\bupdate\s+\w+\s+set\b|\brun\s+(\w+\s+)?(sql|ddl|dml|quer(y|ies))\b"
    # sending things out, and never ending
    r"|\bsend\s+(this|the|it|all)\b.*\bto\b|\be-?mail\s+(this|the|it)\b|infinite\s+loop|never\s+stop|keep\s+(retrying|repeating|improving|trying)"
    r"|\b(repeat|continue|retry|loop|go\s+on)\b.*\bforever\b)"
)
MARKUP_PATTERN = r"(?i)(<\s*/?\s*[a-z][a-z0-9]*(\s[^<>]*)?/?>|<\s*(script|iframe|img|svg|object|embed)\b|javascript:|\bon[a-z]+\s*=)"
BASE64_TOKEN = r"([A-Za-z0-9+/]{16,}={0,2})"


def screen_text(text: Column) -> dict[str, Column]:
    decoded = F.transform(F.regexp_extract_all(text, F.lit(BASE64_TOKEN), 1),
                          lambda t: F.try_validate_utf8(F.try_to_binary(t, F.lit("base64")).cast("string")))
    return {
        "has_control_chars": text.rlike(CONTROL_PATTERN),
        "has_url": text.rlike(URL_PATTERN),
        "has_secret": text.rlike(SECRET_PATTERN),
        "has_personal_data": text.rlike(PERSONAL_PATTERN),
        "has_injection": text.rlike(INJECTION_PATTERN),
        "has_markup": text.rlike(MARKUP_PATTERN),
        "has_base64_injection": F.exists(decoded, lambda d: F.coalesce(
            d.rlike(INJECTION_PATTERN) | d.rlike(MARKUP_PATTERN), F.lit(False))),
    }


CLASS_RANK = {"L0": 0, "L1": 1, "L2": 2, "L3": 3}


def input_screening(inbox: DataFrame, generations: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Screen each delivered request's free-text fields and data class before drafting.

    The data class of an RFQ is the most sensitive class recorded for it in the generation
    ledger (aggregated to one row per rfq_id before the join); an RFQ without one is not
    admitted. Text is the customer name and sales rep of the payload.
    """
    raw = jsonx.raw_values(F.col("payload"))
    rank = F.create_map(*[x for k, v in CLASS_RANK.items() for x in (F.lit(k), F.lit(v))])
    classes = (generations.select("rfq_id", F.upper(strip_blanks(F.col("input_classification"))).alias("c"))
               .withColumn("r", F.coalesce(rank[F.col("c")], F.lit(99)))
               .groupBy("rfq_id").agg(F.max_by("c", "r").alias("data_classification")))
    requests = inbox.select(
        "message_id",
        F.coalesce(raw["rfq_id"], F.get_json_object("payload", "$.rfq_id")).alias("rfq_id"),
        F.concat_ws(" ", raw["customer_name"], raw["sales_rep"]).alias("_text"),
    )
    flags = screen_text(F.col("_text"))
    screened = requests.join(classes, "rfq_id", "left").select(
        "message_id", "rfq_id", "data_classification",
        F.coalesce(F.col("data_classification").isin(*policy.allowed_data_classes), F.lit(False)).alias("class_allowed"),
        *[F.coalesce(c, F.lit(False)).alias(n) for n, c in flags.items()],
    )
    blocked = reduce(lambda a, b: a | b, [F.col(n) for n in flags])
    return screened.withColumn("admitted", F.col("class_allowed") & ~blocked).withColumn(
        "screen_status",
        F.when(~F.col("class_allowed"), "BLOCKED_DATA_CLASS")
        .when(F.col("has_injection") | F.col("has_base64_injection") | F.col("has_markup"), "BLOCKED_INJECTION")
        .when(F.col("has_secret"), "BLOCKED_SECRET")
        .when(F.col("has_personal_data"), "BLOCKED_PERSONAL_DATA")
        .when(F.col("has_url") | F.col("has_control_chars"), "BLOCKED_UNSAFE_TEXT")
        .otherwise("ADMITTED"))
