"""Conversation repair against a brute-force search over all edits, also when conversations are split."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

from quotelens.llm.conversation_repair import Edit, compare, conversation_report, repair_conversations, repaired_messages

SCHEMA = "conv_id long, turn long, role string, text string, fault int"
SPACE = " \t\n\x0b\x0c\r"


def faults_of(rows):
    seen, found = set(), []
    for _, role, text in rows:
        body = text.strip(SPACE)
        found.append("blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else None)
        seen.add((role, text))
    return found


def brute_force(rows):
    """Cheapest (cost, letters, lines) over all edits with at most two insertions between messages."""
    faults, best = faults_of(rows), None
    gaps = ["", "u", "a", "ua", "au"]
    for choice in product("KuaD", repeat=len(rows)):
        if any(f in ("blank", "duplicate") and c != "D" for f, c in zip(faults, choice)):
            continue
        base = sum({"K": 0, "D": 2}.get(c, 1) + 5 * (f == "truncated" and c != "D") for f, c in zip(faults, choice))
        if best and base > best[0]:
            continue
        for inserted in product(gaps, repeat=len(rows) + 1):
            cost = base + 5 * sum(map(len, inserted))
            if best and cost > best[0]:
                continue
            letters, lines = "", []
            for i, gap in enumerate(inserted):
                letters += "I" * len(gap)
                lines += [({"u": "user", "a": "assistant"}[c], "") for c in gap]
                if i < len(rows):
                    letters += {"K": "K", "D": "D"}.get(choice[i], "R")
                    if choice[i] != "D":
                        lines.append(({"K": rows[i][1], "u": "user", "a": "assistant"}[choice[i]], rows[i][2]))
            if re.fullmatch("(s?(ua)+)?", "".join(role[:1] or " " for role, _ in lines)) and (best is None or (cost, letters) < best[:2]):
                best = cost, letters, lines
    return best


def expected(rows):
    rows = sorted(((t, " " if r is None else r, " " if x is None else x) for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    turns, faults = [t for t, _, _ in rows if t is not None], faults_of(rows)
    cost, letters, lines = brute_force(rows)
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    digest = hashlib.sha256("\n".join(f"{r}:{x}" for r, x in lines).encode()).hexdigest()
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, letters, digest)


def made_up(seed, most):
    """Invented chat turns with every kind of fault, null fields and repeated rows."""
    pick = random.Random(seed)
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None, ""]
    texts = ["Yes.", "No!", "What?", "cut off", "", " \t", None, "Ünder\nway. "]
    return [(pick.choice([None, *range(6)]), pick.choice(roles), pick.choice(texts)) for _ in range(pick.randint(1, most))]


def test_against_brute_force(spark):
    conversations = {i: made_up(i, 4) for i in range(70)} | {None: made_up(1000, 4)}
    rows = [(c, *m, 7) for c, messages in conversations.items() for m in messages]
    wanted = {c: expected(messages) for c, messages in conversations.items()}
    for partitions in ("1", "8", "61"):  # with 61, most conversations are split over tasks
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        try:
            found = {r.conv_id: tuple(r)[1:] for r in conversation_report(repair_conversations(spark.createDataFrame(rows, SCHEMA))).collect()}
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
            spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
        assert found == wanted


def test_one_long_conversation_in_many_segments(spark):
    pick = random.Random(5)
    rows = [(1, t, pick.choice(["user", "assistant", "tool"]), pick.choice([f"Turn {t}.", f"Turn {t}", " ", "Again."]), 0) for t in range(4000)]
    reports = []
    for partitions in ("1", "23"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        repaired = repair_conversations(spark.createDataFrame(rows, SCHEMA))
        reports.append([tuple(r) for r in conversation_report(repaired).collect()])
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert repaired.select("segment").distinct().count() > 10
    assert reports[0] == reports[1]
    lines = repaired_messages(repaired).orderBy("segment", "place", "step").collect()
    assert re.fullmatch("(s?(ua)+)?", "".join(r.role[0] for r in lines))
    assert hashlib.sha256("\n".join(f"{r.role}:{r.text}" for r in lines).encode()).hexdigest() == reports[0][0][-1]


def test_no_messages(spark):
    assert conversation_report(repair_conversations(spark.createDataFrame([], SCHEMA))).isEmpty()


def test_order_of_linked_strings():
    pick = random.Random(2)
    strings = ["".join(pick.choices("DIKR", weights=[1, 1, 9, 1], k=pick.randint(0, 12))) for _ in range(80)]

    def linked(text):
        node = Edit(None)
        for letter in text:
            node = Edit(node, letter, "u")
        return node

    for a, b in product(strings, repeat=2):
        order = compare(linked(a), linked(b))
        assert (order > 0) - (order < 0) == (a > b) - (a < b)
