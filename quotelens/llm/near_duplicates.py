"""Near-duplicate documents by MinHash with exact confirmation.

Every text becomes its set of word shingles. Texts with equal sets form one class, and only its
document with the smallest id goes on. Minima of many universal hash functions, taken in bands,
put similar sets into common buckets; the number of bands follows from the similarity asked for,
so that a pair at the threshold is missed with a probability below one in a million.

Within a bucket no list of all pairs is made. First every member is compared with the bucket's
smallest one, and connected components are formed. Where a bucket still holds several components,
its members are compared exactly, in blocks of bounded size that report only joining links.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelens.llm.components import connected_components
from quotelens.llm.tables import read_corpus, stored
from quotelens.llm.words import mixed, shingle_sets

BAND_ROWS = 4
MISSED = 1e-6
BLOCK_SHINGLES = 1 << 20  # shingles of the documents that one task compares with each other
BLOCK_DOCUMENTS = 2048  # and their number, as their common shingles are counted in a square matrix
SIGNATURE_SLACK = 0.2  # four standard deviations and more of the similarity that minima estimate


def bands_for(percent: int) -> int:
    """Bands needed to miss a pair of ``percent`` similarity with probability ``MISSED`` at most."""
    return math.ceil(math.log(MISSED) / math.log(1 - (percent / 100) ** BAND_ROWS))


def _hash_functions(n: int) -> tuple[np.ndarray, np.ndarray]:
    seeds = mixed(np.arange(1, 2 * n + 1, dtype=np.uint64))
    return seeds[:n] | np.uint64(1), seeds[n:]


def signature(shingles: np.ndarray, functions: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The minimum of each universal hash function over a set of shingles."""
    a, b = functions
    low = np.full(len(a), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 4096):
        part = shingles[at : at + 4096]
        for i in range(len(a)):
            low[i] = min(low[i], (part * a[i] + b[i]).min())
    return (low >> np.uint64(32)).astype(np.uint32)


def _fingerprints(docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Per document the size and digest of its shingle set, and a key for each band."""
    bands = bands_for(percent)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        functions = _hash_functions(bands * BAND_ROWS)
        number = np.arange(bands, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        for batch in batches:
            sizes, digests, keys = [], [], []
            for shingles in shingle_sets(batch.column(1), shingle_words):
                sizes.append(len(shingles))
                digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                if not len(shingles):
                    keys.append(None)
                    continue
                minima = signature(shingles, functions).reshape(bands, BAND_ROWS).astype(np.uint64)
                key = number
                for row in minima.T:
                    key = mixed(key + row)
                keys.append(key.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "digest", "bands"],
            )

    columns = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return columns.mapInArrow(work, "doc_id long, n_shingles long, digest binary, bands array<long>")


def _sets(docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The full shingle set and the signature of each document, as bytes."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        functions = _hash_functions(bands_for(percent) * BAND_ROWS)
        for batch in batches:
            sets = list(shingle_sets(batch.column(1), shingle_words))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([s.tobytes() for s in sets], pa.binary()), pa.array([signature(s, functions).tobytes() for s in sets], pa.binary())],
                names=["node", "shingles", "signature"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(work, "node long, shingles binary, signature binary")


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets reach ``percent`` Jaccard similarity."""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    common = len(a) + len(b) - len(np.union1d(a, b))
    return 100 * common >= percent * (len(a) + len(b) - common)


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose signatures and then whose full sets are similar enough."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            columns = [batch.column(c) for c in ("signature_a", "signature_b", "shingles_a", "shingles_b")]
            for sign_a, sign_b, a, b in zip(*columns):
                agree = (np.frombuffer(sign_a.as_buffer(), np.uint32) == np.frombuffer(sign_b.as_buffer(), np.uint32)).mean()
                keep.append(agree >= percent / 100 - SIGNATURE_SLACK and similar(np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64), percent))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    for side in ("a", "b"):
        own = sets.select(F.col("node").alias(side), F.col("shingles").alias(f"shingles_{side}"), F.col("signature").alias(f"signature_{side}"))
        pairs = pairs.join(own, side)
    return pairs.mapInArrow(check, "a long, b long")


def joining_links(sets: list[np.ndarray], components: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links between members of different components, as few as join all that can be joined.

    Intersections of all members are counted at once as a matrix product over the shingles that
    at least two of them have.
    """
    sizes = np.array([len(s) for s in sets])
    values, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    shared = np.bincount(column, minlength=len(values)) > 1
    row, column = row[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
    common = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    row, column, width = row[order], column[order], max(1, min(int(shared.sum()), (1 << 23) // len(sets)))
    for low in range(0, int(shared.sum()), width):
        a, b = np.searchsorted(column, [low, low + width])
        part = np.zeros((len(sets), width), np.float32)
        part[row[a:b], column[a:b] - low] = 1
        common += part @ part.T
    linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    labels, out = components.copy(), []
    for i, j in np.argwhere(np.triu(linked & (labels[:, None] != labels[None, :]))):
        if labels[i] != labels[j]:
            out.append((int(i), int(j)))
            labels[labels == labels[j]] = labels[i]
    return out


def comparison_groups(members: DataFrame) -> DataFrame:
    """Deal the ``members`` (node, bucket, n_shingles, component) of buckets with several components
    to groups (bucket, block_a, block_b) of bounded size, so that any two of a bucket meet in one."""
    # Buckets with the same members need only one look.
    buckets = members.groupBy("bucket").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.sum("n_shingles").alias("shingles"),
        F.count("*").alias("n"), F.sum(F.xxhash64("node").cast("decimal(38,0)")).alias("members"),
    )
    buckets = buckets.where("low < high").groupBy("n", "members").agg(F.min("bucket").alias("bucket"), F.first("shingles").alias("shingles"))
    blocks = F.ceil(F.greatest(2 * F.col("shingles") / BLOCK_SHINGLES, 2 * F.col("n") / BLOCK_DOCUMENTS)).cast("int")
    rows = members.join(stored(buckets.select("bucket", blocks.alias("blocks")), "near-buckets"), "bucket")
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    rows = rows.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return rows.select("bucket", F.least("own", "other").alias("block_a"), F.greatest("own", "other").alias("block_b"), "node", "component")


def _rest(members: DataFrame, components: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between components within buckets, from exact comparisons in blocks."""
    members = members.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    rows = comparison_groups(stored(members, "near-members"))

    def compare(group: pa.Table) -> pa.Table:
        nodes, component = np.asarray(group["node"]), np.asarray(group["component"])
        links = []
        if (component != component[0]).any():
            links = joining_links([np.frombuffer(s.as_buffer(), np.uint64) for s in group["shingles"]], component, percent)
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table({"a": nodes[a], "b": nodes[b]})

    return rows.join(sets.select("node", "shingles"), "node").groupBy("bucket", "block_a", "block_b").applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group ``docs`` (doc_id, text) whose shingle sets reach ``percent`` Jaccard similarity.

    Returns doc_id, n_shingles, component_id (the smallest id reachable over links) and kept (the
    document is that smallest one), one row per input row. Texts without words have an empty set
    and are linked with nothing. Rows that share an id are one document. A row without id is linked
    with nothing, has no component and is kept.
    """
    prints = stored(_fingerprints(docs, shingle_words, percent), "near-fingerprints")
    filled = prints.where("n_shingles > 0 and doc_id is not null")
    classes = stored(filled.groupBy("digest").agg(F.min("doc_id").alias("node")), "near-classes")
    first = classes.select(F.col("node").alias("doc_id")).distinct()
    members = filled.join(first, "doc_id", "left_semi").select(F.col("doc_id").alias("node"), "n_shingles", F.explode("bands").alias("bucket")).distinct()
    members = stored(members, "near-members")

    centers = members.groupBy("bucket").agg(F.min("node").alias("center"), F.max("node").alias("last")).where("center < last")
    in_groups = stored(members.join(stored(centers.drop("last"), "near-centers"), "bucket"), "near-buckets")
    needed = in_groups.select(F.col("node").alias("doc_id")).distinct()
    sets = stored(_sets(docs.join(needed, "doc_id", "left_semi"), shingle_words, percent), "near-sets")
    pairs = in_groups.where("node <> center").select(F.col("node").alias("a"), F.col("center").alias("b")).distinct()
    links = stored(_confirmed(pairs, sets, percent), "near-links")
    rest = stored(_rest(in_groups.drop("center"), connected_components(links), sets, percent), "near-links")
    components = stored(connected_components(links.unionByName(rest)), "near-components")

    labels = classes.join(components, "node", "left").select("digest", F.coalesce("component", "node").alias("component_id"))
    found = prints.join(stored(labels, "near-labels"), "digest", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group the whole ``documents`` table by three-word shingles at 85 percent similarity."""
    return near_duplicates(read_corpus(spark, base_dir, "documents"), shingle_words=3, percent=85)
