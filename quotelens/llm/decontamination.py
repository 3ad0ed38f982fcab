"""Benchmark decontamination by a prefix-filtered join on word shingles.

A document is contaminated where it repeats a window of consecutive words of a benchmark item.
Such a window holds all of its shingles, so it is enough to look for its rarest one, counted over
the whole corpus. Documents give up a row only where one of those rare shingles may occur, with the
words around it; position and length bounds and a comparison of the words decide the rest.

Which shingles matter is told to the tasks by a bitmap, sized by their number up to a fixed limit. Beyond
that limit it lets more other shingles pass, which the joins then drop.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelens.llm.tables import read_corpus, stored
from quotelens.llm.words import ALPHANUMERIC, hashed_words, shingle_hashes, text_chunks

WINDOW_WORDS = 13
SHINGLE_WORDS = 3  # windows of fewer words are one shingle
BITMAP_BITS = (24, 28)  # logarithm of the bitmap's size in bits: 2 to 32 MB
BITS_PER_SHINGLE = 32
CONTAMINATED_SHARE = 20  # contaminated from 1/20 of the words on

_PLAIN = bytes(int(v - 1) if v else 32 for v in ALPHANUMERIC.tolist())
_BUCKET = 32768  # bits of one row of a bitmap under construction


def _item_windows(items: DataFrame, window_words: int) -> DataFrame:
    """Every window of every item (item_id, text): its words and the hashes of its shingles."""
    id_type = items.schema["item_id"].dataType.simpleString()

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, texts, hashes = [], [], []
            for first, data, offsets in text_chunks(batch.column(1)):
                hashed, _, _, counts = hashed_words(data, offsets, ALPHANUMERIC)
                words, at = data.tobytes().translate(_PLAIN), 0
                for i, n in enumerate(counts.tolist()):
                    own = words[offsets[i] : offsets[i + 1]].split()
                    size = min(n, window_words)
                    found = shingle_hashes(hashed[at : at + n], min(size, SHINGLE_WORDS)).view(np.int64)
                    for start in range(n - size + 1 if n else 0):
                        row.append(first + i)
                        texts.append(b" ".join(own[start : start + size]))
                        hashes.append(found[start : start + size - min(size, SHINGLE_WORDS) + 1])
                    at += n
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row, pa.int64())), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(hashes, pa.list_(pa.int64()))],
                names=["item_id", "window", "hashes"],
            )

    return items.select("item_id", "text").mapInArrow(windows, f"item_id {id_type}, window string, hashes array<long>")


def _bitmap(hashes: DataFrame) -> bytes:
    """The leading bits of the ``hash`` column as a bitmap, at most one in 32 of them set unless it has its full size."""
    low, high = BITMAP_BITS
    size = min(high, max(low, (BITS_PER_SHINGLE * hashes.count()).bit_length()))
    place = F.shiftrightunsigned("hash", 64 - size)
    rows = hashes.groupBy(F.floor(place / _BUCKET).alias("bucket")).agg(F.bitmap_construct_agg(place % _BUCKET).alias("bits")).collect()
    bitmap = bytearray(1 << size - 3)
    for r in rows:
        at = r["bucket"] * _BUCKET // 8
        bitmap[at : at + _BUCKET // 8] = r["bits"]
    return bytes(bitmap)


def _marked_shingles(words: np.ndarray, counts: np.ndarray, size: int, marked: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Position, row and hash of the shingles within a row whose bit is set."""
    hashes = shingle_hashes(words, size)
    place = (hashes >> np.uint64(62 - len(marked).bit_length())).view(np.int64)
    at = np.flatnonzero(marked[place >> 3] >> (place & 7).astype(np.uint8) & 1)
    ends = np.cumsum(counts)
    row = np.searchsorted(ends, at, side="right")
    inside = at + size <= ends[row] if len(at) else np.zeros(0, bool)
    return at[inside], row[inside], hashes[at[inside]].view(np.int64)


def _shingle_counts(docs: DataFrame, bitmap: bytes, sizes: list[int]) -> DataFrame:
    """How often shingles marked in ``bitmap`` occur in ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked = np.frombuffer(bitmap, np.uint8)
        for batch in batches:
            found = [np.zeros(0, np.int64)]
            for _, data, offsets in text_chunks(batch.column(0)):
                words, _, _, counts = hashed_words(data, offsets, ALPHANUMERIC)
                found += [_marked_shingles(words, counts, size, marked)[2] for size in sizes]
            hashes, n = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(hashes), pa.array(n)], names=["hash", "n"])

    return docs.select("text").mapInArrow(count, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))


def _sightings(docs: DataFrame, bitmap: bytes, sizes: list[int], window_words: int) -> DataFrame:
    """Per document its number of words and where marked shingles occur, with the words around."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    kind = pa.struct([("hash", pa.int64()), ("position", pa.int32()), ("before", pa.int32()), ("around", pa.string())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked = np.frombuffer(bitmap, np.uint8)
        for batch in batches:
            for first, data, offsets in text_chunks(batch.column(2)):
                words, starts, ends, counts = hashed_words(data, offsets, ALPHANUMERIC)
                plain, last = data.tobytes().translate(_PLAIN), np.cumsum(counts)
                rows, found = [np.zeros(0, np.int64)], []
                for size in sizes:
                    at, row, hashes = _marked_shingles(words, counts, size, marked)
                    begin = last[row] - counts[row]
                    low, high = np.maximum(begin, at - window_words + size), np.minimum(last[row], at + window_words)
                    rows.append(row)
                    for h, position, before, a, b in zip(hashes.tolist(), (at - begin).tolist(), (at - low).tolist(), starts[low].tolist(), ends[high - 1].tolist()):
                        found.append({"hash": h, "position": position, "before": before, "around": b" ".join(plain[a:b].split()).decode()})
                row = np.concatenate(rows)
                order = np.argsort(row, kind="stable")
                lists = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=len(counts)))]).astype(np.int32)
                part = batch.slice(first, len(counts))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(counts), pa.ListArray.from_arrays(pa.array(lists), pa.array(found, kind).take(pa.array(order)))],
                    names=["doc_id", "text_hash", "n_words", "found"],
                )

    schema = f"doc_id {id_type}, text_hash long, n_words long, found array<struct<hash:long,position:int,before:int,around:string>>"
    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(find, schema)


def contamination(docs: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """How much of each document (doc_id, text) repeats ``items`` (item_id, text).

    Returns doc_id, text_hash, n_words, n_hit (words inside a repeated window), item_ids (sorted as
    text; items without id are left out) and contaminated (from one word in 20 on), one row per input row.
    Null and wordless texts have no words and are clean; items without words match nothing.
    """
    windows = stored(_item_windows(items, window_words), "decontamination-windows")
    words = F.size(F.split("window", " "))
    sizes = [r[0] for r in windows.select(F.least(words, F.lit(SHINGLE_WORDS))).distinct().collect()]
    shingles = windows.select("window", F.posexplode("hashes").alias("place", "hash")).distinct()
    counts = _shingle_counts(docs, _bitmap(shingles.select("hash").distinct()), sizes)
    rarest = shingles.join(counts, "hash").groupBy("window").agg(F.min(F.struct("n", "hash", "place")).alias("rarest"))
    rarest = stored(rarest.select("window", "rarest.hash", "rarest.place"), "decontamination-prefixes")

    seen = stored(_sightings(docs, _bitmap(rarest.select("hash").distinct()), sizes, window_words), "decontamination-sightings")
    key = ["doc_id", "text_hash"]
    places = seen.select(*key, F.explode("found").alias("f")).select(*key, "f.*").join(rarest, "hash")
    around, wanted = F.split("around", " "), F.split("window", " ")
    skip = F.col("before") - F.col("place")
    fits = (skip >= 0) & (skip + F.size(wanted) <= F.size(around))
    same = F.when(fits, F.slice(around, skip + 1, F.size(wanted)) == wanted)
    start = F.col("position") - F.col("place")
    hits = places.where(same).select(*key, "window", F.struct(start.alias("start"), (start + F.size(wanted)).alias("end")).alias("span"))
    hits = hits.join(windows.select("window", "item_id").distinct(), "window")
    hits = hits.groupBy(*key).agg(F.collect_set("span").alias("spans"), F.collect_set(F.col("item_id").cast("string")).alias("item_ids"))
    covered = F.aggregate(
        F.array_sort("spans"),
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda a, s: F.struct((a["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(s["start"], a["end"]))).alias("n"), F.greatest(a["end"], s["end"]).alias("end")),
        lambda a: a["n"].cast("long"),
    )
    hits = hits.select(F.col("doc_id").alias("_doc_id"), F.col("text_hash").alias("_text_hash"), covered.alias("_n_hit"), F.array_sort("item_ids").alias("_item_ids"))
    n_hit = F.coalesce("_n_hit", F.lit(0))
    matches = F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("text_hash") == F.col("_text_hash"))
    return seen.select(*key, "n_words").join(hits, matches, "left").select(
        *key, "n_words", n_hit.alias("n_hit"), F.coalesce("_item_ids", F.array().cast("array<string>")).alias("item_ids"),
        ((n_hit > 0) & (CONTAMINATED_SHARE * n_hit >= F.col("n_words"))).alias("contaminated"),
    )


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Check the whole ``documents`` table against the ``benchmark`` table."""
    found = contamination(read_corpus(spark, base_dir, "documents"), read_corpus(spark, base_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"), "contaminated",
    )
