"""Reading corpus tables and storing intermediates in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelens.session import run_dir

ASCII_SPACE = " \t\n\x0b\x0c\r"


def read_corpus(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def other_columns(df: DataFrame, *added: str) -> list[Column]:
    """The columns of ``df`` that stay when an operator adds ``added``; its results replace columns of the same name."""
    names = {name.lower() for name in added}
    return [F.col(f"`{c}`") for c in df.columns if c.lower() not in names]


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and read it back.

    Later steps then start from files that outlive any executor, scan only the columns they
    need, and see a plain scan below their joins, which lets Spark split skewed join keys.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def is_held_out(doc_id: Column) -> Column:
    """The fixed evaluation fold: documents whose CRC-32 of the id, as text, leaves 1 modulo 3."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z and nothing else."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, upper, upper.lower()))
