"""Live CFO summary over a stream of quote rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotelens.operators import margins, staging, summary
from quotelens.session import source_scoped_dir
from quotelens.sources import sinks
from quotelens.sources.tables import read_table, stream_table


def summary_stream(spark: SparkSession, base_dir: str, root: str, max_files: int | None = None):
    """Start the streaming summary: quotes stream, products static, complete-mode aggregate.

    The aggregation state holds one row per (month, method, band, category), bounded by the
    calendar. Every micro-batch publishes the full summary as a version named by its epoch,
    so a replayed epoch rewrites the same version and the commit log never double counts.
    """
    quotes = staging.staged_quotes(stream_table(spark, base_dir, "quotes", max_files))
    products = staging.staged_products(read_table(spark, base_dir, "products"))
    fact = margins.quote_fact(margins.quote_margins(quotes, products))
    aggregated = fact.groupBy(*summary.SUMMARY_KEYS).agg(*summary.summary_measures())

    def publish(batch: DataFrame, epoch_id: int) -> None:
        tag = f"{epoch_id:012d}"
        if not sinks.is_committed(spark, root, tag):
            sinks.publish(spark, root, {"cfo_quote_summary": summary.finish_summary(batch)}, tag=tag)

    return (aggregated.writeStream.outputMode("complete").foreachBatch(publish)
            .option("checkpointLocation", f"{root}/_checkpoint"))


def quote_stream_summary(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Run the stream over everything available (resuming from saved progress) and return the
    latest published summary."""
    root = root or source_scoped_dir(spark, "quote_stream_summary", base_dir)
    summary_stream(spark, base_dir, root).trigger(availableNow=True).start().awaitTermination()
    return sinks.read_current(spark, root, "cfo_quote_summary")
