"""Readers for the input tables of a table folder.

A table folder holds one Parquet dataset per table, named ``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from quotelens.sources.schemas import TABLES


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table under its declared schema (column pruning and filter pushdown
    reach the Parquet scan because the read is a plain ``DataFrameReader`` scan)."""
    return spark.read.schema(TABLES[name]).parquet(table_path(base_dir, name))


def stream_table(spark: SparkSession, base_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read one input table as a stream of its files, under the declared schema.

    A table stored as a folder of files is streamed file by file; a table stored as a single
    file is streamed from its folder with a file-name filter, since the streaming file source
    watches folders.
    """
    path = table_path(base_dir, name)
    reader = spark.readStream.schema(TABLES[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    files = spark.read.schema(TABLES[name]).parquet(path).inputFiles()
    single_file = len(files) == 1 and files[0].rstrip("/").endswith("/" + path.rstrip("/").split("/")[-1])
    if single_file:
        return reader.option("pathGlobFilter", path.rstrip("/").split("/")[-1]).parquet(base_dir)
    return reader.parquet(path)


def read_written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A table that a job appends to; empty before its first write."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
