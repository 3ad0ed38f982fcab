"""Best-fit packing of tokenized documents into training sequences of a fixed length.

How well items pack depends on their lengths alone, and there are at most ``capacity`` lengths.
Spark therefore counts the pieces of each length, the packing is planned on that histogram, and
every piece finds its place from its length and its rank among the pieces of that length. The
plan's size depends on the capacity, never on the number of documents.

The plan treats pieces above a third of the capacity first: at most two of them share a sequence,
so each is matched greedily with the longest partner that still fits. Shorter pieces then go,
longest first, to the gap they fill best.
"""

from __future__ import annotations

import heapq
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelens.llm.tables import read_corpus, stored
from quotelens.llm.tokens import encoder, tokenizer_text, with_end
from quotelens.llm.words import row_slices

CAPACITY = 2048
SLICE_BYTES = 8 << 20
PIECE_SCHEMA = "piece int, start long, length long, ids_crc32 long"

# One row of a plan: pieces ranked first_rank.. of one length fill ``sequences`` sequences from
# first_sequence on, ``copies`` side by side in each, beginning at ``offset``.
PLAN_COLUMNS = ("length", "first_rank", "copies", "offset", "first_sequence")


def plan_packing(counts: dict[int, int], capacity: int = CAPACITY) -> np.ndarray:
    """Plan the packing of ``counts[length]`` pieces per length; rows as in ``PLAN_COLUMNS``,
    ordered by length and first rank."""
    left = {n: c for n, c in counts.items() if c > 0}
    large = sorted((n for n in left if 3 * n > capacity), reverse=True)
    groups: list[tuple[int, int, list[tuple[int, int]]]] = []  # sequences, gap, [(length, copies)]
    for length in large:
        for partner in large:
            if not left[length]:
                break
            if length + partner > capacity or partner > length or not left[partner]:
                continue
            pairs = left[length] // 2 if partner == length else min(left[length], left[partner])
            if pairs:
                left[length] -= pairs
                left[partner] -= pairs
                run = [(length, 2)] if partner == length else [(length, 1), (partner, 1)]
                groups.append((pairs, capacity - length - partner, run))
        if left[length]:
            groups.append((left[length], capacity - length, [(length, 1)]))
            left[length] = 0

    gaps: dict[int, list[tuple[int, list[tuple[int, int]]]]] = defaultdict(list)
    for sequences, gap, run in groups:
        gaps[gap].append((sequences, run))
    open_gaps = sorted(gaps)
    for length in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        rest = left[length]
        usable = [g for g in open_gaps if g >= length]
        heapq.heapify(usable)
        while rest:
            gap = heapq.heappop(usable) if usable else capacity
            if not gaps[gap]:
                if gap == capacity:
                    gaps[gap].append((rest, []))  # no gap left that fits: open new sequences
                else:
                    continue
            sequences, run = gaps[gap].pop()
            copies = min(gap // length, rest)
            filled = min(sequences, rest // copies)
            if filled < sequences and not (gap == capacity and not run):
                gaps[gap].append((sequences - filled, run))
            gaps[gap - copies * length].append((filled, [*run, (length, copies)]))
            rest -= filled * copies
            if gap < capacity:
                heapq.heappush(usable, gap)
        open_gaps = sorted(g for g, found in gaps.items() if found and g)

    rows, used, sequence = [], defaultdict(int), 0
    for gap in sorted(gaps):
        for sequences, run in gaps[gap]:
            offset = 0
            for length, copies in run:
                rows.append((length, used[length], copies, offset, sequence))
                used[length] += sequences * copies
                offset += length * copies
            sequence += sequences
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, len(PLAN_COLUMNS))


def tokenized_pieces(docs: DataFrame, id_column: str, text_column: str, definition: str, end_id: int = 0,
                     capacity: int = CAPACITY) -> DataFrame:
    """One row per piece of each document: the document's ids with ``end_id`` after them, cut only
    where they exceed ``capacity``. A null text is empty, so it leaves one piece of one id."""
    id_type = docs.schema[id_column].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(definition, keeps_spaces=False).encode
        for batch in batches:
            for rows in row_slices(batch.column(1), SLICE_BYTES):
                part = batch.slice(rows.start, rows.stop - rows.start)
                ids, counts = with_end(*encode(part.column(1)), end_id)
                data = memoryview(ids.astype("<u4").tobytes())
                pieces = -(-counts // capacity)
                row = np.repeat(np.arange(len(counts)), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * capacity
                length = np.minimum(capacity, counts[row] - start)
                first = (np.cumsum(counts) - counts)[row] + start
                sums = [zlib.crc32(data[4 * a : 4 * (a + n)]) for a, n in zip(first.tolist(), length.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length), pa.array(sums, pa.int64())],
                    names=[id_column, "piece", "start", "length", "ids_crc32"],
                )

    return docs.select(id_column, text_column).mapInArrow(cut, f"`{id_column}` {id_type}, {PIECE_SCHEMA}")


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have a ``length`` of 1 to ``capacity``.

    ``pieces`` is read several times and must be stored. Pieces of one length are ranked within
    random shares of the table, so a length that most pieces have is ranked by many tasks.
    Equal rows are packed as separate pieces; an empty table gives an empty result.
    """
    spark = pieces.sparkSession
    shares = 16 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    names = [c for c in pieces.columns]
    ranked = pieces.withColumn("_share", F.pmod(F.xxhash64(*names), F.lit(shares))).repartition(F.col("_share"))
    counts = stored(ranked.groupBy("_share", "length").agg(F.count("*").alias("_n")), "packing-counts")
    total = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    plan = plan_packing(total, capacity)

    by_length = Window.partitionBy("length").orderBy("_share").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("_share", "length", F.coalesce(F.sum("_n").over(by_length), F.lit(0)).alias("_before"))
    order = Window.partitionBy("_share", "length").orderBy(*names)
    ranked = ranked.withColumn("_rank", F.row_number().over(order) - 1)
    ranked = ranked.join(before, ["_share", "length"]).withColumn("_rank", F.col("_rank") + F.col("_before"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length, first_rank, copies, offset, first_sequence = plan.T
        most = 1 + int(max(total.values()))
        for batch in batches:
            size, rank = np.asarray(batch.column("length")), np.asarray(batch.column("_rank"))
            row = np.searchsorted(length * most + first_rank, size * most + rank, side="right") - 1
            nth = rank - first_rank[row]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in names), pa.array(first_sequence[row] + nth // copies[row]), pa.array(offset[row] + nth % copies[row] * size)],
                names=[*names, "sequence_id", "offset"],
            )

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.select(*names, "_rank").mapInArrow(place, f"{fields}, sequence_id long, offset long")


def packed_documents(spark: SparkSession, docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text) and pack them: one row per piece with its sequence and place."""
    definition = tokenizer_text("word_bpe_49k.json", tokenizer_dir)
    return pack(stored(tokenized_pieces(docs, "doc_id", "text", definition), "packing-pieces"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pack the whole ``documents`` table into sequences of at most 2048 tokens."""
    return packed_documents(spark, read_corpus(spark, base_dir, "documents"))
