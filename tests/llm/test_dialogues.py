"""Conversation repair against a search over all edits, on short made-up conversations."""

import hashlib
import heapq
import random
import re

import pytest

from ecglake.llm import dialogues

GRAMMAR = {"": "su", "s": "u", "u": "a", "a": "u"}


def faults_of(rows):
    seen, out = set(), []
    for _, role, text in rows:
        last = re.sub(r"[\x20\x09-\x0D]+", "", text)[-1:]
        out.append("b" if not last else "d" if (role, text) in seen else "." if last in ".!?" else "t")
        seen.add((role, text))
    return out


def cheapest(rows, faults):
    """Cost, log and turns of the best repair, by trying edits in the order of their cost and log."""
    heap = [(0, "", 0, "", ())]
    done = set()
    while heap:
        cost, log, i, last, out = heapq.heappop(heap)
        if i == len(rows) and last in ("", "a"):
            return cost, log, out
        if (i, last) in done:
            continue
        done.add((i, last))
        for role in ("user", "assistant"):
            if role[0] in GRAMMAR[last]:
                heapq.heappush(heap, (cost + 3, log + "I", i, role[0], (*out, f"{role}:")))
        if i < len(rows):
            _, role, text = rows[i]
            heapq.heappush(heap, (cost + 4, log + "D", i + 1, last, out))
            if faults[i] in ".t":
                more = 3 * (faults[i] == "t")
                if role[:1] and role[:1] in GRAMMAR[last]:
                    heapq.heappush(heap, (cost + more, log + "K", i + 1, role[:1], (*out, f"{role}:{text}")))
                for new in ("user", "assistant"):
                    if new[0] in GRAMMAR[last]:
                        heapq.heappush(heap, (cost + 3 + more, log + "R", i + 1, new[0], (*out, f"{new}:{text}")))
    raise AssertionError("a conversation can always be deleted")


def expected(rows):
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, *r[1:]))
    faults = faults_of(rows)
    turns = [t for t, _, _ in rows if t is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    cost, log, out = cheapest(rows, faults)
    digest = hashlib.sha256("\n".join(out).encode()).hexdigest()
    return (gaps, faults.count("b"), faults.count("d"), faults.count("t"), illegal, cost, log, digest)


def made_up_conversations():
    rng = random.Random(9)
    texts = ["Yes.", "No!", "Well", "", " \n", "é 漢?", None, "ok ... \t", "one.", "two.", "three.", "four.", "five", "six!"]
    roles = ["user", "assistant"] * 6 + ["system", "tool", "", None]
    talks = {k: [(rng.choice([None, *range(20)]), rng.choice(roles), rng.choice(texts)) for _ in range(rng.randint(1, 12))] for k in range(250)}
    for k, size in ((900, 70), (901, 33), (902, 16), (903, 17)):
        talks[k] = [(i, rng.choice(roles[i % 2 :: 2]), f"{i}{rng.choice('..!,')}") for i in range(size) if rng.random() < 0.9]
    talks[904] = [(5, "user", "Hi.")] * 40
    return talks


@pytest.mark.parametrize("part", [3, 16])
def test_repairs_equal_a_full_search(spark, monkeypatch, part):
    monkeypatch.setattr(dialogues, "PART", part)
    for rows in made_up_conversations().values():
        rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, *r[1:]))
        repaired = dialogues._Repair()
        for row, fault in zip(rows, faults_of(rows), strict=True):
            repaired.add(*row, fault)
        assert tuple(repaired.result()) == expected(rows)


def test_table_of_conversations(spark):
    talks = made_up_conversations()
    rows = [(k, *turn, 1) for k, turns in talks.items() for turn in turns] + [(None, 1, "user", "Hm.", 1)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, cost int").repartition(5)
    got = {r[0]: tuple(r[1:]) for r in dialogues.repair(table).collect()}
    assert got == {k: expected(turns) for k, turns in talks.items()} | {None: expected([(1, "user", "Hm.")])}
    assert dialogues.repair(table.limit(0)).count() == 0
