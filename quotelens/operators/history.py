"""Quote history: repeated quote ids and the current-state quote table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RAW_QUOTE_COLUMNS = [
    "quote_id", "created_at", "customer_name", "product_id", "requested_quantity",
    "spot_material_surcharge_pct", "quote_lead_time_days", "created_by", "quoted_price_usd",
    "is_margin_violated", "status",
]


def duplicate_quote_report(quotes: DataFrame) -> DataFrame:
    """Quote ids stored more than once: row count, distinct versions (NULL equals NULL) and the
    raw status values seen. Counting distinct row structs runs as a two-stage aggregation, so a
    quote id holding a large share of the rows is still pre-aggregated before the shuffle."""
    version = F.struct(*RAW_QUOTE_COLUMNS)
    return (
        quotes.where(F.col("quote_id").isNotNull())
        .groupBy("quote_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct(version).alias("n_versions"),
            F.array_sort(F.collect_set("status")).alias("statuses"),
        )
        .where(F.col("n_rows") > 1)
        .select("quote_id", "n_rows", "n_versions", (F.col("n_versions") > 1).alias("conflicting"),
                "statuses")
    )


def with_storage_order(quotes: DataFrame, batch_rank: int = 0) -> DataFrame:
    """Attach the storage position (batch, file path, row index in the file) of each row."""
    return quotes.select(
        *RAW_QUOTE_COLUMNS,
        F.struct(
            F.lit(batch_rank).alias("batch"),
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.row_index").alias("row"),
        ).alias("_position"),
    )


def latest_per_quote(positioned: DataFrame) -> DataFrame:
    """Keep the last row per quote id by storage position; NULL ids are not merged.

    ``max_by`` is a plain hash aggregate with a map-side partial step, so no window sort is
    needed and hot ids are reduced before they are shuffled.
    """
    return (
        positioned.where(F.col("quote_id").isNotNull())
        .groupBy("quote_id")
        .agg(F.max_by(F.struct(*RAW_QUOTE_COLUMNS[1:]), F.col("_position")).alias("_last"))
        .select("quote_id", "_last.*")
    )


# DuckDB SQL of the duplicate report; used to test the Spark code.
DUPLICATE_QUOTE_REPORT_SQL = """
SELECT quote_id, count(*) AS n_rows,
       count(DISTINCT {'a': quote_id, 'b': created_at, 'c': customer_name, 'd': product_id,
                       'e': requested_quantity, 'f': spot_material_surcharge_pct,
                       'g': quote_lead_time_days, 'h': created_by, 'i': quoted_price_usd,
                       'j': is_margin_violated, 'k': status}) AS n_versions,
       count(DISTINCT {'a': quote_id, 'b': created_at, 'c': customer_name, 'd': product_id,
                       'e': requested_quantity, 'f': spot_material_surcharge_pct,
                       'g': quote_lead_time_days, 'h': created_by, 'i': quoted_price_usd,
                       'j': is_margin_violated, 'k': status}) > 1 AS conflicting,
       coalesce(list_sort(list(DISTINCT status) FILTER (WHERE status IS NOT NULL)), []) AS statuses
FROM quotes WHERE quote_id IS NOT NULL
GROUP BY quote_id HAVING count(*) > 1
"""
