import hashlib
import heapq
import random
import re

import pytest

from lodgetext.llm.conversation_repair import repair_conversations, summarise_repairs

ROWS = "conv_id long, turn long, role string, text string, id string, place int"


def faults_of(turns: list) -> list:
    seen, out = set(), []
    for _, role, text in turns:
        body = re.sub(r"[\x20\x09-\x0D]", "", text)
        out.append("blank" if not body else "duplicate" if (role, text) in seen
                   else "truncated" if body[-1] not in ".!?" else None)
        seen.add((role, text))
    return out


def cheapest(turns: list) -> tuple:
    """Least (cost, letters) by a search over all edit sequences, with the repaired lines."""
    faults = faults_of(turns)
    queue = [(0, "", 0, "", ())]
    done = set()
    while True:
        cost, letters, at, roles, lines = heapq.heappop(queue)
        state = (at, roles[-1:] if len(roles) > 1 or roles != "s" else "s!")
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, letters, "\n".join(lines)
        if state in done:
            continue
        done.add(state)

        def push(more, letter, ahead, role=None, text=""):
            new = roles + (role[:1] if role else "")
            if re.fullmatch("s?(ua)*u?", new) and (role is None or role[:1] in list("sua")):
                heapq.heappush(queue, (cost + more, letters + letter, at + ahead, new,
                                       lines + ((f"{role}:{text}",) if role else ())))
        for role in ("user", "assistant"):
            push(5, "I", 0, role)
        if at < len(turns):
            _, role, text = turns[at]
            push(2, "D", 1)
            if faults[at] in (None, "truncated"):
                stays = 5 * (faults[at] == "truncated")
                if role[:1] in list("sua"):
                    push(stays, "K", 1, role, text)
                for new in ("user", "assistant"):
                    push(1 + stays, "R", 1, new, text)


def wanted(turns: list) -> dict:
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
    faults, numbers = faults_of(turns), [t for t, _, _ in turns if t is not None]
    cost, audit, text = cheapest(turns)
    return {"gaps": max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
            **{f: faults.count(f) for f in ("blank", "duplicate", "truncated")},
            "illegal": sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:])),
            "cost": cost, "audit": audit, "repaired_sha256": hashlib.sha256(text.encode()).hexdigest()}


def made_up_turns(pick: random.Random, length: int) -> list:
    """Chat turns made up for the test, with many faults."""
    out = []
    for turn in range(length):
        role = pick.choice(["user", "assistant"] * 3 + ["system", "tool", ""]) if pick.random() < 0.4 else ("user", "assistant")[turn % 2]
        text = pick.choice(["Yes.", "No!", "", " \n", "cut off", "Why? ", f"Text {turn}.", f"Text {turn}.", f"Left {turn}"])
        out.append((None if pick.random() < 0.05 else turn + (turn > 5) - (pick.random() < 0.1), role, text))
    return out


@pytest.mark.parametrize("partitions", ["1", "13"])
def test_repairs_equal_a_search_over_all_edits(spark, partitions):
    pick = random.Random(3)
    talks = {k: made_up_turns(pick, pick.randint(1, 12)) for k in range(150)}
    talks[500] = made_up_turns(pick, 400)       # lies in several partitions
    talks[501] = [(3, "user", "Same.")] * 300
    rows = [(k, *t, "clash", 1) for k, turns in talks.items() for t in turns]
    pick.shuffle(rows)
    table = spark.createDataFrame([*rows, (None, 1, "user", "Nobody's.", "x", 1)], ROWS).repartition(3)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        found = {r["id"]: r.asDict() for r in summarise_repairs(repair_conversations(table)).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert found.keys() == talks.keys()
    for k, turns in talks.items():
        assert {c: v for c, v in found[k].items() if c != "id"} == wanted(turns), (k, turns)


def test_nulls_and_no_rows(spark):
    rows = [(1, None, None, None, "x", 1), (1, 1, "user", "Hello.", "x", 1)]
    table = spark.createDataFrame(rows, ROWS)
    edits = repair_conversations(table).orderBy("place").collect()
    assert [(r["edit"], r["fault"], r["role"], r["new_role"]) for r in edits] == [
        ("D", "blank", "", None), ("D", None, "user", None)]
    assert summarise_repairs(repair_conversations(table.limit(0))).count() == 0
