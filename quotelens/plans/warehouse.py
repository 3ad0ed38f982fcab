"""Warehouse jobs that store tables: the full rebuild with its quality report, the dashboard's datasets,
the current-state quote table and the duplicate report."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelens.operators import history, margins, quality, reports, staging, summary
from quotelens.policy import DEFAULT_POLICY, Policy
from quotelens.session import source_scoped_dir
from quotelens.sources import sinks
from quotelens.sources.intermediate import written_once
from quotelens.sources.tables import read_table

FACT_CLUSTER = ("quote_method", "status", "category")
SUMMARY_CLUSTER = ("quote_method", "response_speed_band", "category")


def store_layers(raw_products: DataFrame, raw_quotes: DataFrame, root: str, version: str, policy: Policy = DEFAULT_POLICY) -> quality.Layers:
    """Write quote fact and CFO summary as an uncommitted version and return all layers of the build.

    The join and the per-quote formulas run once: fact, summary and checks read the written margin layer.
    """
    spark = raw_quotes.sparkSession
    products, quotes = staging.staged_products(raw_products), staging.staged_quotes(raw_quotes, policy)
    margin_rows = written_once(margins.quote_margins(quotes, products, policy), "quote-margins")
    fact = spark.read.parquet(sinks.write_version(margins.quote_fact(margin_rows), root, "quote_fact", version, sort_within=FACT_CLUSTER))
    summary_path = sinks.write_version(summary.cfo_quote_summary(fact), root, "cfo_quote_summary", version, sort_within=SUMMARY_CLUSTER)
    return quality.Layers(products, quotes, margin_rows, fact, spark.read.parquet(summary_path))


def warehouse_build(spark: SparkSession, base_dir: str, root: str | None = None,
                    policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Rebuild the quote fact and CFO summary in full, run all 55 checks on the stored tables,
    and publish fact, summary and quality report together. Returns the stored summary rows.

    Nothing becomes visible until the final commit record is written: a failure anywhere
    leaves the previously published build in place.
    """
    root = root or source_scoped_dir(spark, "warehouse", base_dir)
    version = sinks.new_version()
    layers = store_layers(read_table(spark, base_dir, "products"), read_table(spark, base_dir, "quotes"), root, version, policy)
    sinks.write_version(quality.quality_report(layers, policy).coalesce(1), root, "quality_report", version)
    sinks.commit(spark, root, {"quote_fact": version, "cfo_quote_summary": version, "quality_report": version})
    return layers.cfo_quote_summary


def quality_report(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Build the warehouse and return the report that was stored with it: one row per data check."""
    root = root or source_scoped_dir(spark, "warehouse", base_dir)
    warehouse_build(spark, base_dir, root)
    return sinks.read_current(spark, root, "quality_report")


def row_counts(tables: dict[str, DataFrame], name: str) -> DataFrame:
    """One row per table: its name in column ``name`` and its rows, 0 when it is empty."""
    counts = [df.agg(F.count("*").alias("n_rows")).select(F.lit(table).alias(name), "n_rows") for table, df in tables.items()]
    return reduce(DataFrame.unionByName, counts)


def dashboard_refresh(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Publish both reporting extracts and the seven dashboard panels, all from one stored fact and summary.

    One commit publishes them together, so readers never see panels of different builds. Returns the stored
    rows of each dataset.
    """
    root = root or source_scoped_dir(spark, "dashboard", base_dir)
    version = sinks.new_version()
    layers = store_layers(read_table(spark, base_dir, "products"), read_table(spark, base_dir, "quotes"), root, version)
    panels = [reports.cfo_alerts, reports.executive_kpis, reports.method_performance, reports.speed_performance,
              reports.category_margin_risk, reports.revenue_leakage_deals, reports.monthly_method_trend]
    datasets = {"quote_extract": reports.quote_extract(layers.quote_fact), "summary_extract": reports.summary_extract(layers.cfo_quote_summary),
                **{panel.__name__: panel(layers.quote_fact) for panel in panels}}
    stored = {name: spark.read.parquet(sinks.write_version(df, root, name, version)) for name, df in datasets.items()}
    sinks.commit(spark, root, {name: version for name in ("quote_fact", "cfo_quote_summary", *stored)})
    return row_counts(stored, "dataset")


def quote_upsert(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Merge the quotes table (as one batch, in storage order) into the current-state table.

    The stored table keeps one row per quote id: the row stored last wins. Applying the same
    batch again yields the same table, because its rows outrank the stored ones both times.
    """
    root = root or source_scoped_dir(spark, "quote_upsert", base_dir)
    batch = history.with_storage_order(read_table(spark, base_dir, "quotes"), batch_rank=1)
    current = sinks.read_current(spark, root, "quotes_current")
    if current is not None:
        earlier = current.select(
            *history.RAW_QUOTE_COLUMNS,
            F.struct(F.lit(0).alias("batch"), F.lit("").alias("file"),
                     F.lit(0).cast("bigint").alias("row")).alias("_position"))
        batch = earlier.unionByName(batch)
    sinks.publish(spark, root, {"quotes_current": history.latest_per_quote(batch)})
    return sinks.read_current(spark, root, "quotes_current").select(*history.RAW_QUOTE_COLUMNS)


def duplicate_quote_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return history.duplicate_quote_report(read_table(spark, base_dir, "quotes"))
