"""Token files: whole texts as range-coded token ids in ascending document order.

A token file is a Parquet folder. Each row is a segment: the ids of consecutive documents as
independently reset, checksummed blocks, with the documents' ids and lengths beside them. Parquet
gives the files atomic publication and column pruning on any storage Spark can write to.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelens.llm.range_coder import decode_segment, encode_segment
from quotelens.llm.tables import read_corpus
from quotelens.llm.tokens import encoder, tokenizer_text, with_end
from quotelens.llm.words import row_slices
from quotelens.session import run_dir

END_ID = 2
SEGMENT_TEXT_BYTES = 8 << 20

_SEGMENT = pa.schema([
    ("shard", pa.int32()), ("segment", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("doc_tokens", pa.list_(pa.int64())),
    ("n_ids", pa.int64()), ("block_ids", pa.int32()), ("vocabulary", pa.binary()), ("block_words", pa.list_(pa.int32())),
    ("block_crc32", pa.list_(pa.int64())), ("payload", pa.binary()),
])
SEGMENT_SCHEMA = (
    "shard int, segment int, doc_ids array<long>, doc_tokens array<long>, n_ids long, block_ids int, vocabulary binary, "
    "block_words array<int>, block_crc32 array<long>, payload binary"
)
TOKENS_SCHEMA = "shard int, segment int, doc_id long, start long, n_tokens long, ids_crc32 long"


def write_token_files(docs: DataFrame, path: str, definition: str, end_id: int = END_ID) -> None:
    """Encode ``docs`` (doc_id, text) and write a token file at ``path``, which must not exist.

    Documents are range-partitioned by id, so shards follow each other in id order. A null text is
    empty: its only id is ``end_id``. A null doc_id sorts first; rows that share an id keep one
    entry each. An empty table gives an empty file.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_texts = encoder(definition, keeps_spaces=True).encode
        shard, segment = TaskContext.get().partitionId(), 0
        for batch in batches:
            for rows in row_slices(batch.column(1), SEGMENT_TEXT_BYTES):
                ids, counts = with_end(*encode_texts(batch.column(1)[rows]), end_id)
                row = encode_segment(ids) | {"shard": shard, "segment": segment, "doc_ids": batch.column(0)[rows].to_pylist(), "doc_tokens": counts.tolist()}
                yield pa.RecordBatch.from_pylist([row], schema=_SEGMENT)
                segment += 1

    shards = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(shards, "doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(encode, SEGMENT_SCHEMA).write.option("compression", "none").parquet(path)


def read_token_files(spark: SparkSession, path: str, with_ids: bool = False) -> DataFrame:
    """Decode a token file: per document its doc_id, start (ids of all documents before it),
    n_tokens and ids_crc32, and with ``with_ids`` the ids themselves. Raises on a corrupt block."""
    segments = spark.read.schema(SEGMENT_SCHEMA).parquet(path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                data = decode_segment(row).astype("<u4")
                counts = np.array(row["doc_tokens"], np.int64)
                starts = np.cumsum(counts) - counts
                view = memoryview(data.tobytes())
                sums = [zlib.crc32(view[4 * a : 4 * (a + n)]) for a, n in zip(starts.tolist(), counts.tolist())]
                same = np.ones(len(counts), np.int32)
                columns = {
                    "shard": pa.array(same * row["shard"]), "segment": pa.array(same * row["segment"]), "doc_id": pa.array(row["doc_ids"], pa.int64()),
                    "start": pa.array(starts), "n_tokens": pa.array(counts), "ids_crc32": pa.array(sums, pa.int64()),
                }
                if with_ids:
                    columns["ids"] = pa.ListArray.from_arrays(pa.array(np.append(starts, len(data)).astype(np.int32)), pa.array(data.astype(np.int64)))
                yield pa.RecordBatch.from_pydict(columns)

    # Starts are summed in two steps, so no task orders more than one shard's segments or one row per shard.
    sizes = segments.select("shard", "segment", "n_ids")
    shards = sizes.groupBy("shard").agg(F.sum("n_ids").alias("_ids"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("shard", F.coalesce(F.sum("_ids").over(earlier), F.lit(0)).alias("_shard_start"))
    within = Window.partitionBy("shard").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("_start", F.coalesce(F.sum("n_ids").over(within), F.lit(0))).join(shards, "shard")
    decoded = segments.mapInArrow(decode, TOKENS_SCHEMA + (", ids array<long>" if with_ids else ""))
    start = (F.col("start") + F.col("_start") + F.col("_shard_start")).alias("start")
    columns = [start if c == "start" else c for c in decoded.columns if c not in ("shard", "segment")]
    return decoded.join(sizes.drop("n_ids"), ["shard", "segment"]).select(columns)


def tokenized_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the whole ``documents`` table to a token file and report each document from it."""
    path = run_dir(spark, "token-files")
    write_token_files(read_corpus(spark, base_dir, "documents"), path, tokenizer_text("byte_bpe_50k.json"))
    return read_token_files(spark, path)
