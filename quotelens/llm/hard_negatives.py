"""Hard negatives for contrastive training: rows of another label that score just below a positive.

Anchors are searched against all rows in blocks. Each block links its anchors by a minimum spanning
tree. A row's score at an anchor differs from its score at the parent by at most the length of the edge
times the row's norm, so a row is scored again only where these bounds meet a window that is searched.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelens.llm.tables import stored

POSITIVES, NEGATIVES = 5, 3
LOW_PERCENT, HIGH_PERCENT = 50, 95
QUANTA = 256
TREE_ANCHORS = 512
ROUND_ANCHORS = 16384  # anchors sent to all tasks at once: 8 MB at 64 components
_ROWS = 2048

TREES = "tree long, node long, parent long, edge double, id long, label long, vector array<double>"
_FOUND = pa.schema([("anchor_id", pa.int64()), ("positive_id", pa.int64()), ("positive_score", pa.int64()), ("id", pa.int64()), ("score", pa.int64())])
FOUND = "anchor_id long, positive_id long, positive_score long, id long, score long"


class Wish(NamedTuple):
    """The best rows with scores from ``low`` to ``high`` are wanted for an anchor, or for one of its positives."""

    anchor_id: int
    positive_id: int | None
    positive_score: int | None
    low: float
    high: float


class Tree(NamedTuple):
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    parents: np.ndarray
    edges: np.ndarray


def usable_rows(rows: DataFrame, quanta: int = QUANTA) -> DataFrame:
    """id, label and vector in whole steps of 1/``quanta``, without rows that lack a label, an id or a finite component."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * quanta).cast("double"))
    return kept.select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), vector.alias("vector"))


def spanning_tree(anchors: pd.DataFrame) -> pd.DataFrame:
    """Order the anchors of a block so that each follows its parent in their minimum spanning tree."""
    vectors = np.stack(anchors["vector"].to_numpy())
    n = len(vectors)
    near, parent = np.full(n, np.inf), np.full(n, -1)
    place, order, at = np.zeros(n, int), [], 0
    while True:
        place[at] = len(order)
        order.append(at)
        near[at] = -1
        if len(order) == n:
            break
        distance = np.sqrt(((vectors - vectors[at]) ** 2).sum(1))
        closer = distance < near
        near[closer], parent[closer] = distance[closer], at
        at = int(np.argmin(np.where(near < 0, np.inf, near)))
    parents = np.array([-1, *place[parent[order[1:]]]])
    edges = np.array([0.0, *(np.sqrt(((vectors[i] - vectors[parent[i]]) ** 2).sum()) for i in order[1:])])
    found = anchors.iloc[order].assign(node=range(n), parent=parents, edge=edges)
    return found[["tree", "node", "parent", "edge", "id", "label", "vector"]]


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:k]
    return scores[order], ids[order]


class _Search:
    """The best rows so far for each wish about the anchors of one tree."""

    def __init__(self, tree: Tree, wishes: list[list[Wish]], same_label: bool, k: int):
        self.tree, self.wishes, self.same_label, self.k = tree, wishes, same_label, k
        self.lows = [[wish.low for wish in own] for own in wishes]
        self._clear()
        # Anchors are rows too, so the worst of the best among them bounds what any row must reach.
        self.add(tree.ids, tree.labels, tree.vectors)
        self._clear()

    def _clear(self) -> None:
        self.found = [[(np.empty(0), np.empty(0, np.int64)) for _ in own] for own in self.wishes]

    def add(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        tree = self.tree
        norms = np.sqrt((vectors**2).sum(1)) * (1 + 1e-9)
        lower, upper = np.empty((2, len(tree.ids), len(ids)))
        for node, parent in enumerate(tree.parents):
            if parent < 0:
                lower[node] = upper[node] = vectors @ tree.vectors[node]
            else:
                reach = tree.edges[node] * norms
                np.subtract(lower[parent], reach, out=lower[node])
                np.add(upper[parent], reach, out=upper[node])
            if not self.wishes[node]:
                continue
            if self.same_label:
                wanted = (labels == tree.labels[node]) & (ids != tree.ids[node])
            else:
                wanted = labels != tree.labels[node]
            # Scores are whole numbers, so half a step covers the rounding of the bounds.
            wanted &= (upper[node] > min(self.lows[node]) - 0.5) & (lower[node] < max(wish.high for wish in self.wishes[node]) + 0.5)
            at = np.flatnonzero(wanted)
            scores = vectors[at] @ tree.vectors[node]
            lower[node, at] = upper[node, at] = scores
            for i, wish in enumerate(self.wishes[node]):
                inside = (scores >= self.lows[node][i]) & (scores <= wish.high)
                if inside.any():
                    old_scores, old_ids = self.found[node][i]
                    self.found[node][i] = best, _ = _best(np.append(old_scores, scores[inside]), np.append(old_ids, ids[at[inside]]), self.k)
                    if len(best) == self.k:
                        self.lows[node][i] = max(self.lows[node][i], best[-1])

    def rows(self) -> Iterator[tuple]:
        for own, results in zip(self.wishes, self.found):
            for wish, (scores, ids) in zip(own, results):
                for score, other in zip(scores.tolist(), ids.tolist()):
                    yield wish.anchor_id, wish.positive_id, wish.positive_score, other, int(score)


def _by_length(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, labels and vectors of the rows with vectors of one length, a few at a time."""
    ids, labels = batch.column("id").to_numpy(), batch.column("label").to_numpy()
    vectors = batch.column("vector")
    ends = vectors.offsets.to_numpy()
    values, lengths = vectors.values.to_numpy(), np.diff(ends)
    for length in np.unique(lengths):
        same = np.flatnonzero(lengths == length)
        for at in np.array_split(same, -(-len(same) // _ROWS)):
            yield ids[at], labels[at], values[ends[at][:, None] + np.arange(length)]


def _searcher(shared, same_label: bool, k: int) -> Callable:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = None
        for batch in batches:
            searches = searches or [_Search(tree, wishes, same_label, k) for tree, wishes in shared.value]
            for ids, labels, vectors in _by_length(batch):
                for one in searches:
                    if one.tree.vectors.shape[1] == vectors.shape[1]:
                        one.add(ids, labels, vectors)
        found = [row for one in searches or [] for row in one.rows()]
        yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(list(zip(*found)) or [[]] * 5, _FOUND)], schema=_FOUND)

    return search


def _best_rows(rows: DataFrame, trees: list[Tree], wishes: dict[int, list[Wish]], same_label: bool, k: int, job: str) -> DataFrame:
    """For each wish the best ``k`` rows of all, from the best of each task."""
    shared = rows.sparkSession.sparkContext.broadcast([(tree, [wishes.get(i, []) for i in tree.ids.tolist()]) for tree in trees])
    found = rows.mapInArrow(_searcher(shared, same_label, k), FOUND)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
    return stored(found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k), job)


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                        low_percent: int = LOW_PERCENT, high_percent: int = HIGH_PERCENT, round_anchors: int = ROUND_ANCHORS) -> DataFrame:
    """Hard negatives of the anchors among ``rows`` (vec_id, embedding, label; others are ignored).

    For each row that ``is_anchor`` selects and each of its ``positives`` best rows of the same label,
    returns the best ``negatives`` rows of another label whose score is ``low_percent`` to
    ``high_percent`` of the positive's: anchor_id, positive_id, rank, negative_id, positive_score and
    negative_score. The score is the inner product in whole steps; of equal scores the smaller id comes
    first. Scores are exact below 2**53.

    Rows without an id, a label or finite components take no part, and vectors of different lengths are
    never compared. Rows that share an id are rows of their own, of which one serves as anchor.
    Anchors go to all tasks in rounds of at most ``round_anchors``; rows are never shuffled.
    """
    spark = rows.sparkSession
    usable = usable_rows(rows)
    anchors = usable_rows(rows.where(is_anchor)).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("a")).select("id", "a.*")
    anchors = stored(anchors, "hard-negative-anchors")
    sizes = {r["length"]: r["n"] for r in anchors.groupBy(F.size("vector").alias("length")).agg(F.count("*").alias("n")).collect()}
    results = []
    for length, n in sizes.items():
        blocks = -(-n // TREE_ANCHORS)
        tree = F.pmod(F.xxhash64("id"), F.lit(blocks))
        linked = anchors.where(F.size("vector") == length).withColumn("tree", tree).groupBy("tree").applyInPandas(spanning_tree, TREES)
        linked = stored(linked, "hard-negative-trees")
        per_round = max(1, round_anchors // TREE_ANCHORS)
        for first in range(0, blocks, per_round):
            part = linked.where(F.col("tree").between(first, first + per_round - 1)).toPandas().sort_values(["tree", "node"])
            trees = [Tree(t["id"].to_numpy(), t["label"].to_numpy(), np.stack(t["vector"].to_numpy()), t["parent"].to_numpy(), t["edge"].to_numpy()) for _, t in part.groupby("tree")]
            every = {i: [Wish(i, None, None, -np.inf, np.inf)] for i in part["id"].tolist()}
            near = _best_rows(usable, trees, every, True, positives, "hard-negative-positives")
            windows: dict[int, list[Wish]] = {}
            for r in near.select("anchor_id", "id", "score").distinct().toLocalIterator():
                low, high = -(-low_percent * r["score"] // 100), high_percent * r["score"] // 100
                if low <= high:
                    windows.setdefault(r["anchor_id"], []).append(Wish(r["anchor_id"], r["id"], r["score"], low, high))
            results.append(_best_rows(usable, trees, windows, False, negatives, "hard-negatives"))
    if not results:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    return reduce(DataFrame.unionByName, results).select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
