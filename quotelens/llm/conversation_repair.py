"""Repair of the turn structure of conversations: ``(system? (user assistant)+)?``.

Each message is kept (K), given the other role (R) or deleted (D), and empty messages are inserted
(I), at the least total cost. The edits so far form a string, and of equally cheap strings the least in
ASCII order counts. Strings are persistent: each edit is a node linked to the edits before it, so
alternatives share their beginnings and none is ever copied.

Messages are sorted over all tasks, so a very long conversation is split into segments. A segment is
solved for each state in which it may start, and the cheapest way through all segments is chosen after.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cmp_to_key
from itertools import groupby, islice

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelens.llm.tables import ASCII_SPACE, stored

KEEP, REROLE, DELETE, INSERT = "KRDI"
COST = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED_COST = 5
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"

# States of a repaired conversation: what its last message is.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
WANTED = {EMPTY: "u", SYSTEM: "u", USER: "a", ASSISTANT: "u"}
AFTER = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
# Insertions that complete a conversation, as pairs of edit and role initial.
COMPLETION = {EMPTY: "", SYSTEM: "IuIa", USER: "Ia", ASSISTANT: ""}

_PRIME, _BASE = (1 << 61) - 1, 911382323
MESSAGES = "conv_id long, turn long, role string, text string, fault string"
EDITS = f"{MESSAGES}, segment long, place long, options array<string>, costs array<long>, ranks array<long>, closes boolean"


class Edit:
    """The last edit of a string of edits, linked to the ones before it.

    ``up[k]`` is the edit 2**k places before, ``hash`` a rolling hash of the whole string.
    """

    __slots__ = ("depth", "hash", "letter", "role", "up")

    def __init__(self, before: Edit | None, letter: str = "", role: str = ""):
        self.letter, self.role, self.up = letter, role, []
        self.depth, self.hash = (0, 0) if before is None else (before.depth + 1, (before.hash * _BASE + ord(letter)) % _PRIME)
        k = 0
        while before is not None:
            self.up.append(before)
            before = before.up[k] if k < len(before.up) else None
            k += 1

    def at(self, depth: int) -> Edit:
        node = self
        while node.depth > depth:
            node = node.up[(node.depth - depth).bit_length() - 1]
        return node

    def string(self) -> str:
        """All edits in order, each as its letter and the initial of the resulting role."""
        parts, node = [], self
        while node.depth:
            parts.append(node.letter + node.role)
            node = node.up[0]
        return "".join(reversed(parts))


def _same(a: Edit, b: Edit) -> bool:
    """Whether two strings with equal hashes really are equal; shared beginnings end the walk."""
    while a is not b and a.depth:
        if a.letter != b.letter:
            return False
        a, b = a.up[0], b.up[0]
    return True


def compare(a: Edit, b: Edit) -> int:
    """ASCII order of two strings of edits: below, at or above 0."""
    x, y = a.at(min(a.depth, b.depth)), b.at(min(a.depth, b.depth))
    if x.hash == y.hash and _same(x, y):
        return a.depth - b.depth
    end_x, end_y = x, y
    for k in reversed(range(len(x.up))):
        if k < len(x.up) and x.up[k].hash != y.up[k].hash:
            x, y = x.up[k], y.up[k]
    if x.letter == y.letter or not _same(x.up[0], y.up[0]):  # two different strings share a hash
        first, second = end_x.string()[::2], end_y.string()[::2]
        return -1 if first < second else 1
    return -1 if x.letter < y.letter else 1


def _offer(best: dict, state: int, cost: int, before: Edit, letter: str, role: str) -> None:
    old = best.get(state)
    if old is None or cost <= old[0]:
        edit = Edit(before, letter, role)
        if old is None or cost < old[0] or compare(edit, old[1]) < 0:
            best[state] = cost, edit


def solved(initials: list[str], faults: list[str | None], start: int) -> dict[int, tuple[int, Edit]]:
    """The cheapest edits of a run of messages for each state after it, from one state before it."""
    best = {start: (0, Edit(None))}
    for initial, fault in zip(initials, faults):
        before = dict(best)
        for state, (cost, edit) in best.items():
            if state != USER:
                _offer(before, USER, cost + COST[INSERT], edit, INSERT, "u")
        if USER in before:
            _offer(before, ASSISTANT, before[USER][0] + COST[INSERT], before[USER][1], INSERT, "a")
        best = {}
        for state, (cost, edit) in before.items():
            _offer(best, state, cost + COST[DELETE], edit, DELETE, "-")
            if fault in (BLANK, DUPLICATE):
                continue
            cost += TRUNCATED_COST * (fault == TRUNCATED)
            role = WANTED[state]
            if initial == role or (initial == "s" and state == EMPTY):
                _offer(best, AFTER[initial], cost + COST[KEEP], edit, KEEP, initial)
            if initial != role:
                _offer(best, AFTER[role], cost + COST[REROLE], edit, REROLE, role)
    return best


def _per_message(edits: str) -> list[str]:
    """Split a string of edits behind each one that takes a message of the input."""
    pieces, start = [], 0
    for i in range(0, len(edits), 2):
        if edits[i] != INSERT:
            pieces.append(edits[start : i + 2])
            start = i + 2
    return pieces


def cheapest_way(segments: list[tuple[list[int], list[int]]]) -> list[tuple[int, int]]:
    """States before and after each segment on the cheapest way through a conversation.

    A segment has, for each start and end state, the cost (below 0: impossible) and the ASCII rank of its
    edits among those of the same start. Every string ends with an edit of the segment's last message,
    so of two different ones neither begins the other, and the first difference decides.
    """
    best, back = {EMPTY: (0, 0)}, []
    for costs, ranks in segments:
        ways = {}
        for end in range(4):
            ends = [(cost + costs[4 * start + end], rank, start) for start, (cost, rank) in best.items() if costs[4 * start + end] >= 0]
            if ends:
                ways[end] = min(ends)
        order = sorted(ways, key=lambda end: (ways[end][1], ranks[4 * ways[end][2] + end]))
        best = {end: (ways[end][0], order.index(end)) for end in ways}
        back.append({end: way[2] for end, way in ways.items()})
    end = min(best, key=lambda state: (best[state][0] + COST[INSERT] * (len(COMPLETION[state]) // 2), best[state][1]))
    way = []
    for starts in reversed(back):
        way.append((starts[end], end))
        end = starts[end]
    return way[::-1]


def _solved_segment(rows: pd.DataFrame, whole: bool, first: bool) -> pd.DataFrame:
    """Add the edits of each message: the chosen ones for a whole conversation, else all alternatives."""
    initials, faults = rows["role"].str[:1].tolist(), [None if pd.isna(f) else f for f in rows["fault"]]
    costs, ranks, texts = [-1] * 16, [0] * 16, {}
    for start in range(4) if first and not whole else [EMPTY]:
        ends = solved(initials, faults, start)
        for rank, end in enumerate(sorted(ends, key=cmp_to_key(lambda a, b: compare(ends[a][1], ends[b][1])))):
            costs[4 * start + end], ranks[4 * start + end] = ends[end][0], rank
            texts[4 * start + end] = ends[end][1]
    if whole:
        [(start, end)] = cheapest_way([(costs, ranks)])
        options = [[piece] for piece in _per_message(texts[4 * start + end].string())]
        options[-1][0] += COMPLETION[end]
    else:
        options = list(map(list, zip(*(_per_message(texts[i].string()) if i in texts else [""] * len(rows) for i in range(16)))))
    n = len(rows)
    rest = [None] * (n - 1)
    return rows.assign(options=options, costs=[None if whole else costs, *rest], ranks=[None if whole else ranks, *rest], closes=[False] * (n - 1) + [not whole])


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, bool]]:
    """The messages of each run of whole conversations, and whether the task's input ends with it."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        ids = batch.column("conv_id")
        last = ids[-1]
        if waiting and waiting[-1].column("conv_id")[-1] == last:
            waiting.append(batch)  # still the same conversation
            continue
        cut = batch.num_rows - 1
        while cut and ids[cut - 1] == last:
            cut -= 1
        done = [*waiting, batch.slice(0, cut)]
        waiting = [batch.slice(cut)]
        if sum(part.num_rows for part in done):
            yield pa.Table.from_batches(done), False
    if waiting:
        yield pa.Table.from_batches(waiting), True


def _solved_messages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Solve the sorted messages of one task. Its first and last conversation may go on elsewhere."""
    segment, first = TaskContext.get().partitionId(), True
    for table, ends in _conversations(batches):
        rows, parts, end = table.to_pandas(integer_object_nulls=True), [], 0
        groups = [rows.iloc[end : (end := end + len(list(same)))] for _, same in groupby(table.column("conv_id").to_pylist())]
        for i, group in enumerate(groups):
            parts.append(_solved_segment(group, whole=not first and not (ends and i == len(groups) - 1), first=first))
            first = False
        solved_rows = pd.concat(parts, ignore_index=True)
        solved_rows["segment"], solved_rows["place"] = segment, range(len(solved_rows))
        yield from pa.Table.from_pandas(solved_rows[list(_ARROW.names)], schema=_ARROW, preserve_index=False).to_batches(max_chunksize=10000)


_ARROW = pa.schema([
    ("conv_id", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string()), ("fault", pa.string()), ("segment", pa.int64()), ("place", pa.int64()),
    ("options", pa.list_(pa.string())), ("costs", pa.list_(pa.int64())), ("ranks", pa.list_(pa.int64())), ("closes", pa.bool_()),
])


def _chosen(segments: pd.DataFrame) -> pd.DataFrame:
    """The alternative that each segment of a split conversation takes."""
    segments = segments.sort_values("segment")
    way = cheapest_way(list(zip(segments["costs"], segments["ranks"])))
    completion = [""] * (len(way) - 1) + [COMPLETION[way[-1][1]]]
    return segments[["conv_id", "segment"]].assign(option=[4 * start + end for start, end in way], completion=completion)


def with_faults(messages: DataFrame) -> DataFrame:
    """``messages`` with the first fault of each: blank, duplicate (role and text seen earlier) or truncated."""
    text = F.btrim("text", F.lit(ASCII_SPACE))
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))) > 1
    fault = F.when(text == "", BLANK).when(seen, DUPLICATE).when(~F.right(text, F.lit(1)).isin(".", "!", "?"), TRUNCATED)
    return messages.withColumn("fault", fault)


def repair_conversations(messages: DataFrame) -> DataFrame:
    """The edits of each message of ``messages`` (conv_id, turn, role, text; others are ignored).

    Returns conv_id, turn, role, text, fault, segment, place and ``edits``. The messages of a conversation
    are in order of segment and place, which is that of turn (nulls first), role and text. ``edits``
    holds pairs of an edit and the initial of the resulting role (``-`` for a deleted message): first
    the insertions before the message, then its own, and after the last one those that complete it.
    A null role or text counts as one space. Repeated rows are duplicates; a null conv_id is a
    conversation of its own.
    """
    blank = F.lit(" ")
    own = messages.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", blank).alias("role"), F.coalesce("text", blank).alias("text"))
    order = [F.asc_nulls_first("conv_id"), F.asc_nulls_first("turn"), "role", "text"]
    ranged = with_faults(own).repartitionByRange(*order).sortWithinPartitions(*order)
    solved_rows = stored(ranged.mapInArrow(_solved_messages, EDITS), "conversation-edits")
    segments = solved_rows.where("costs is not null").select("conv_id", "segment", "costs", "ranks")
    way = segments.groupBy("conv_id").applyInPandas(_chosen, "conv_id long, segment long, option int, completion string")
    way = way.withColumnsRenamed({"conv_id": "way_conv_id", "segment": "way_segment"})
    split = solved_rows.join(way, (F.col("segment") == F.col("way_segment")) & F.col("conv_id").eqNullSafe(F.col("way_conv_id")), "left")
    edits = F.concat(F.get("options", F.coalesce("option", F.lit(0))), F.when(F.col("closes"), F.col("completion")).otherwise(""))
    return split.select("conv_id", "turn", "role", "text", "fault", "segment", "place", edits.alias("edits"))


def repaired_messages(repaired: DataFrame) -> DataFrame:
    """The messages that remain or are new after :func:`repair_conversations`, with their ``edit``.

    Ordered by segment, place and step within a conversation.
    """
    pairs = F.regexp_extract_all("edits", F.lit("(..)"), 1)
    steps = repaired.select("conv_id", "segment", "place", "role", "text", F.posexplode(pairs).alias("step", "pair"))
    edit, initial = F.substring("pair", 1, 1), F.substring("pair", 2, 1)
    role = F.when(edit == KEEP, F.col("role")).when(initial == "u", "user").otherwise("assistant")
    text = F.when(edit == INSERT, "").otherwise(F.col("text"))
    return steps.where(edit != DELETE).select("conv_id", "segment", "place", "step", edit.alias("edit"), role.alias("role"), text.alias("text"))


REPORT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired_sha256 string")
_REPORT_ARROW = pa.schema([(name, pa.int64()) for name in ("conv_id", "gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost")] + [("audit", pa.string()), ("repaired_sha256", pa.string())])
LEGAL = {"su", "ua", "au"}


def _report(conv_id: int | None, messages: Iterator[tuple]) -> tuple:
    """Report one conversation, reading its messages once."""
    faults = dict.fromkeys((BLANK, DUPLICATE, TRUNCATED), 0)
    illegal = cost = distinct = 0
    first = last = before = None
    audit, digest, started = [], hashlib.sha256(), False
    for _, turn, own_role, text, fault, edits in messages:
        if turn is not None and turn != last:
            first, last, distinct = turn if first is None else first, turn, distinct + 1
        if fault:
            faults[fault] += 1
        illegal += before is not None and before + own_role[:1] not in LEGAL
        before = own_role[:1]
        for edit, initial in zip(edits[::2], edits[1::2]):
            audit.append(edit)
            cost += COST[edit] + TRUNCATED_COST * (fault == TRUNCATED and edit in (KEEP, REROLE))
            if edit != DELETE:
                role = own_role if edit == KEEP else {"u": "user", "a": "assistant"}[initial]
                digest.update(f"{chr(10) * started}{role}:{'' if edit == INSERT else text}".encode())
                started = True
    gaps = last - first + 1 - distinct if distinct else 0
    return conv_id, gaps, *faults.values(), illegal, cost, "".join(audit), digest.hexdigest()


def _reported(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    reports = (_report(conv_id, messages) for conv_id, messages in groupby(rows, key=lambda row: row[0]))
    while some := list(islice(reports, 1000)):
        yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*some), _REPORT_ARROW)], schema=_REPORT_ARROW)


def conversation_report(repaired: DataFrame) -> DataFrame:
    """One row per conversation of :func:`repair_conversations`.

    Turns that are missing between the first and the last, messages by fault, neighbours whose roles do not
    follow each other, the cost and letters of the edits, and the SHA-256 of the repaired
    ``role:text`` lines. A conversation's messages pass through one task, since a digest needs them in
    order, but are never held together.
    """
    order = ["conv_id", "segment", "place"]
    return repaired.repartition("conv_id").sortWithinPartitions(*order).select("conv_id", "turn", "role", "text", "fault", "edits").mapInArrow(_reported, REPORT)
