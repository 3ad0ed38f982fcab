"""Landing zone: parse raw CSV exports held as binary file contents and verify each landing
batch against its SHA-256 manifest.

Files are spread across tasks and each file's lines are exploded and typed with built-in CSV
and cast functions; a file's status is one grouped aggregation over its lines, so no file is
ever pulled to the driver. A file is held as one binary value (under 2 GB, as Spark's
``binaryFile`` source also requires).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Declared column types of the two raw exports, in file order.
PRODUCT_FIELDS = (
    ("product_id", "string"), ("product_name", "string"), ("category", "string"),
    ("base_material", "string"), ("raw_material_cost_usd", "double"),
    ("estimated_labor_hours", "double"), ("labor_rate_hourly_usd", "double"),
    ("cfo_target_gross_margin_pct", "double"),
)
QUOTE_FIELDS = (
    ("quote_id", "string"), ("created_at", "timestamp"), ("customer_name", "string"),
    ("product_id", "string"), ("requested_quantity", "bigint"),
    ("spot_material_surcharge_pct", "double"), ("quote_lead_time_days", "double"),
    ("created_by", "string"), ("quoted_price_usd", "double"), ("is_margin_violated", "boolean"),
    ("status", "string"),
)
FIELDS = {"products": PRODUCT_FIELDS, "quotes": QUOTE_FIELDS}

PRODUCTS_FILE = "products_and_costs.csv"
QUOTES_FILE = "quotation_transactions.csv"
ALLOWED_MANIFEST_NAMES = (PRODUCTS_FILE, QUOTES_FILE)

DOUBLE_TEXT = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
BIGINT_TEXT = r"\A[+-]?[0-9]+\z"
BOOLEAN_TEXT = r"\A(true|false)\z"
TIMESTAMP_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# A comma outside double quotes separates two fields.
FIELD_SEPARATOR = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def file_name(path: Column) -> Column:
    return F.regexp_extract(path, r"[^/\\]*$", 0)


def table_of(path: Column) -> Column:
    name = file_name(path)
    return (F.when(name == PRODUCTS_FILE, "products")
            .when(name.startswith("quotation_transactions") & name.endswith(".csv"), "quotes"))


def normalized_text(content: Column, charset: str = "UTF-8") -> Column:
    """Text without a leading byte-order mark, with CRLF and CR turned into LF; NULL when the bytes
    are not UTF-8 but should be."""
    text = F.try_validate_utf8(content.cast("string")) if charset == "UTF-8" else F.decode(content, charset)
    return F.regexp_replace(F.regexp_replace(text, "\\A\ufeff", ""), "\r\n?", "\n")


def typed_field(raw: Column, kind: str) -> Column:
    """Parse one CSV field under its declared type; NULL when it does not parse."""
    if kind == "string":
        return raw
    if kind == "double":
        return F.when(raw.rlike(DOUBLE_TEXT), raw.try_cast("double"))
    if kind == "bigint":
        return F.when(raw.rlike(BIGINT_TEXT), raw.try_cast("bigint"))
    if kind == "boolean":
        return F.when(raw.rlike(BOOLEAN_TEXT), raw == "true")
    if kind == "timestamp":
        return F.when(raw.rlike(TIMESTAMP_TEXT),
                      F.try_to_timestamp(F.concat(raw, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX")))
    raise ValueError(kind)


def landed_lines(landed: DataFrame) -> DataFrame:
    """One row per data line of each recognised export: path, batch, table, line number, text."""
    # A file that is not UTF-8 fails, but its lines are counted: they end alike in a one-byte character set.
    text = F.coalesce(normalized_text(F.col("content")), normalized_text(F.col("content"), "ISO-8859-1"))
    files = landed.select("path", "batch_id", table_of(F.col("path")).alias("table_name"), text.alias("_text")).where(F.col("table_name").isNotNull())
    # A final line terminator ends the last line; it does not start another one.
    body = F.regexp_replace(F.col("_text"), "\n\\z", "")
    lines = files.select("path", "batch_id", "table_name", F.posexplode(F.split(body, "\n", -1)).alias("line_no", "line"))
    return lines.where(F.col("line_no") > 0)


def parse_lines(lines: DataFrame, table: str) -> DataFrame:
    """Typed rows of one table's lines, with ``_ok`` telling whether every field parsed."""
    fields = FIELDS[table]
    schema = ", ".join(f"c{i} string" for i in range(len(fields)))
    parsed = F.from_csv(F.col("line"), schema, {"escape": '"', "mode": "PERMISSIVE"})
    raw = [parsed[f"c{i}"] for i in range(len(fields))]
    typed = [typed_field(r, kind).alias(name) for r, (name, kind) in zip(raw, fields)]
    ok = reduce(lambda a, b: a & b, [r.isNull() | typed_field(r, kind).isNotNull() for r, (_, kind) in zip(raw, fields)])
    width_ok = F.size(F.split(F.col("line"), FIELD_SEPARATOR, -1)) == len(fields)
    return lines.where(F.col("table_name") == table).select(
        "path", "batch_id", "line_no", *typed, F.coalesce(ok & width_ok, F.lit(False)).alias("_ok"))


def load_report(landed: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Per-file load status and the typed rows per table (rows of failed files included,
    flagged by the report; callers keep only rows of LOADED files)."""
    lines = landed_lines(landed)
    typed = {t: parse_lines(lines, t) for t in FIELDS}
    checked = reduce(lambda a, b: a.unionByName(b), [
        df.select("path", "_ok") for df in typed.values()])
    status = checked.groupBy("path").agg(F.count(F.lit(1)).alias("data_rows"),
                                         F.count(F.when(~F.col("_ok"), 1)).alias("_bad"))
    files = landed.select("path", table_of(F.col("path")).alias("table_name"), F.is_valid_utf8(F.col("content").cast("string")).alias("_text_ok"))
    files = files.where(F.col("table_name").isNotNull())
    report = files.join(status, "path", "left").select(
        "path", "table_name",
        F.when(F.col("_text_ok") & (F.coalesce(F.col("_bad"), F.lit(0)) == 0), "LOADED").otherwise("FAILED").alias("load_status"),
        F.coalesce(F.col("data_rows"), F.lit(0)).cast("bigint").alias("data_rows"),
    ).withColumn("loaded_rows", F.when(F.col("load_status") == "LOADED", F.col("data_rows")).otherwise(F.lit(0)).cast("bigint"))
    return report, typed


def loaded_rows(typed: DataFrame, report: DataFrame, table: str) -> DataFrame:
    """Rows of one table from files that loaded completely."""
    ok_files = report.where(F.col("load_status") == "LOADED").select("path")
    return typed.join(ok_files, "path", "left_semi").select(*[name for name, _ in FIELDS[table]])


def file_hashes(landed: DataFrame) -> DataFrame:
    """SHA-256 of each file's normalized text (UTF-8, no BOM, LF line ends)."""
    return landed.select("batch_id", "path", F.lower(file_name(F.col("path"))).alias("name"),
                         F.sha2(F.encode(normalized_text(F.col("content")), "UTF-8"), 256).alias("file_hash"))


MANIFEST_LINE = r"\A([0-9A-Fa-f]{64})\s\s([^/\\]+)\z"


def manifest_verification(landed: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per landing batch: malformed, unexpected, duplicate, missing and mismatched entries."""
    allowed = F.array(*[F.lit(n) for n in ALLOWED_MANIFEST_NAMES])
    lines = manifest.where(F.trim(F.regexp_replace(F.col("line"), r"(?U)\s", "")) != "").select(
        "batch_id", "line_no", "line",
        F.col("line").rlike(MANIFEST_LINE).alias("well_formed"),
        F.lower(F.regexp_extract("line", MANIFEST_LINE, 1)).alias("listed_hash"),
        F.lower(F.regexp_extract("line", MANIFEST_LINE, 2)).alias("name"))
    good = lines.where("well_formed")
    first_per_name = good.where(F.array_contains(allowed, F.col("name"))).groupBy("batch_id", "name").agg(
        F.min_by("listed_hash", "line_no").alias("listed_hash"), F.count(F.lit(1)).alias("n_lines"))
    hashes = file_hashes(landed).groupBy("batch_id", "name").agg(F.collect_set("file_hash").alias("file_hashes"))
    names = F.explode(allowed).alias("name")
    batches = manifest.select("batch_id").unionByName(landed.select("batch_id")).distinct()
    expected = batches.select("batch_id", names)
    per_name = expected.join(first_per_name, ["batch_id", "name"], "left").join(hashes, ["batch_id", "name"], "left")
    name_counts = per_name.groupBy("batch_id").agg(
        F.sum(F.coalesce(F.col("n_lines") - 1, F.lit(0))).alias("duplicate_entries"),
        F.count(F.when(F.col("listed_hash").isNull(), 1)).alias("missing_entries"),
        F.count(F.when(F.col("listed_hash").isNotNull()
                       & ~F.coalesce(F.array_contains(F.col("file_hashes"), F.col("listed_hash")), F.lit(False)), 1))
        .alias("mismatched_entries"))
    line_counts = lines.groupBy("batch_id").agg(
        F.count(F.when(~F.col("well_formed"), 1)).alias("malformed_lines"),
        F.count(F.when(F.col("well_formed") & ~F.array_contains(allowed, F.col("name")), 1)).alias("unexpected_entries"))
    counts = ["malformed_lines", "unexpected_entries", "duplicate_entries", "missing_entries", "mismatched_entries"]
    out = batches.join(line_counts, "batch_id", "left").join(name_counts, "batch_id", "left").select(
        "batch_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts])
    return out.withColumn("verified", reduce(lambda a, b: a & b, [F.col(c) == 0 for c in counts]))
