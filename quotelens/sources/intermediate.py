"""Intermediates that several outputs read."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quotelens.session import run_dir


def written_once(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and read it back.

    It is then computed once, its files outlive any executor, and each later read scans only
    the columns it needs.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
