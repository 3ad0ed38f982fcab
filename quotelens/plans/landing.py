"""Raw-file jobs: load landed CSV exports, verify manifests, reload the raw tables and recover the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from quotelens.operators import quality, reports
from quotelens.plans import warehouse
from quotelens.session import source_scoped_dir
from quotelens.sources import landing, sinks
from quotelens.sources.csv_files import verify_row_counts
from quotelens.sources.tables import read_table


def raw_file_load(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Parse every landed export under its declared schema, then publish the rows of fully
    parsed files to the raw products and quotes tables in one commit; a file with any bad
    value contributes nothing. Returns the per-file report."""
    root = root or source_scoped_dir(spark, "raw_load", base_dir)
    landed = read_table(spark, base_dir, "landed_files")
    report, typed = landing.load_report(landed)
    version = sinks.new_version()
    report_path = sinks.write_version(report, root, "load_report", version)
    stored_report = spark.read.parquet(report_path)
    for table in landing.FIELDS:
        sinks.write_version(landing.loaded_rows(typed[table], stored_report, table), root, table, version)
    sinks.commit(spark, root, {"load_report": version, "products": version, "quotes": version})
    return stored_report


def manifest_verification(spark: SparkSession, base_dir: str) -> DataFrame:
    return landing.manifest_verification(read_table(spark, base_dir, "landed_files"),
                                         read_table(spark, base_dir, "manifest_lines"))


def reload_plan(landed: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per landing batch: whether its manifest verifies and both exports parse, with their row counts."""
    verified = landing.manifest_verification(landed, manifest)
    report, _ = landing.load_report(landed)
    name = landing.file_name(F.col("path"))
    batch_files = report.join(landed.select("path", "batch_id"), "path").where(
        name.isin(landing.PRODUCTS_FILE, landing.QUOTES_FILE))
    per_batch = batch_files.groupBy("batch_id").agg(
        F.max(F.when(name == landing.PRODUCTS_FILE, F.col("data_rows"))).alias("products_rows"),
        F.max(F.when(name == landing.QUOTES_FILE, F.col("data_rows"))).alias("quotes_rows"),
        F.count(F.when((name == landing.PRODUCTS_FILE) & (F.col("load_status") == "LOADED"), 1)).alias("_p_ok"),
        F.count(F.when((name == landing.QUOTES_FILE) & (F.col("load_status") == "LOADED"), 1)).alias("_q_ok"),
    )
    return verified.select("batch_id", F.col("verified").alias("manifest_verified")).join(
        per_batch, "batch_id", "left").select(
        "batch_id", "manifest_verified", "products_rows", "quotes_rows",
        ((F.coalesce(F.col("_p_ok"), F.lit(0)) > 0) & (F.coalesce(F.col("_q_ok"), F.lit(0)) > 0)).alias("parsed"))


def write_raw_tables(landed: DataFrame, batch: Row, root: str, version: str) -> dict[str, DataFrame]:
    """Write both raw tables of one landing batch as an uncommitted version, count them again and return them.

    ``batch`` is its row of ``reload_plan``; only its own files are parsed.
    """
    files = landed.where((F.col("batch_id") == batch.batch_id) & landing.file_name(F.col("path")).isin(landing.PRODUCTS_FILE, landing.QUOTES_FILE))
    report, typed = landing.load_report(files)
    written = {t: files.sparkSession.read.parquet(sinks.write_version(landing.loaded_rows(typed[t], report, t), root, t, version))
               for t in landing.FIELDS}
    recount = verify_row_counts(written, {"products": batch.products_rows, "quotes": batch.quotes_rows})
    mismatches = recount.where(~F.col("matches")).collect()  # at most one row per table
    if mismatches:
        raise RuntimeError(f"rows written differ from the files of {batch.batch_id}; nothing was replaced: {mismatches}")
    return written


def raw_reload(spark: SparkSession, base_dir: str, execute: bool = False, confirm_production: bool = False,
               namespace: str = "staging", root: str | None = None) -> DataFrame:
    """Reload the raw tables from the last landing batch that verifies and parses.

    Dry run by default. The manifest is verified and every value parsed before anything is
    written; the written tables are recounted against the files, and only then does one commit
    replace both raw tables. The production namespace also needs ``confirm_production``.
    """
    if namespace == "production" and execute and not confirm_production:
        raise PermissionError("writing the production namespace needs confirm_production=True")
    root = root or f"{source_scoped_dir(spark, 'raw_reload', base_dir)}/{namespace}"
    landed = read_table(spark, base_dir, "landed_files")
    plan = reload_plan(landed, read_table(spark, base_dir, "manifest_lines")).withColumn(
        "applied", F.lit(execute) & F.col("manifest_verified") & F.col("parsed")).orderBy("batch_id")
    if not execute:
        return plan
    decided = plan.collect()  # one small row per landing batch
    applied = [r for r in decided if r.applied]
    if applied:
        version = sinks.new_version()
        sinks.commit(spark, root, {t: version for t in write_raw_tables(landed, applied[-1], root, version)})
    return spark.createDataFrame(decided, plan.schema)


def warehouse_recovery(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Restore the raw tables from the newest good landing batch and rebuild every layer from them.

    Raw tables, quote fact, CFO summary, quality report and both reporting extracts are published by one
    commit, so a failure anywhere leaves all earlier tables in place. Failing data checks are reported, not
    enforced. Returns the stored rows of each layer, or no row when no batch qualifies.
    """
    root = root or source_scoped_dir(spark, "warehouse_recovery", base_dir)
    landed = read_table(spark, base_dir, "landed_files")
    good = reload_plan(landed, read_table(spark, base_dir, "manifest_lines")).where("manifest_verified AND parsed")
    batch = good.orderBy(F.desc("batch_id")).first()
    if batch is None:
        return spark.createDataFrame([], "batch_id string, layer string, n_rows bigint")
    version = sinks.new_version()
    raw = write_raw_tables(landed, batch, root, version)
    layers = warehouse.store_layers(raw["products"], raw["quotes"], root, version)
    outputs = {"quality_report": quality.quality_report(layers).coalesce(1), "quote_extract": reports.quote_extract(layers.quote_fact),
               "summary_extract": reports.summary_extract(layers.cfo_quote_summary)}
    for name, df in outputs.items():
        sinks.write_version(df, root, name, version)
    counted = {"raw_products": raw["products"], "raw_quotes": raw["quotes"], "staged_products": layers.staged_products,
               "staged_quotes": layers.staged_quotes, "quote_fact": layers.quote_fact, "cfo_quote_summary": layers.cfo_quote_summary}
    sinks.commit(spark, root, {name: version for name in (*raw, "quote_fact", "cfo_quote_summary", *outputs)})
    return warehouse.row_counts(counted, "layer").select(F.lit(batch.batch_id).alias("batch_id"), "layer", "n_rows")
