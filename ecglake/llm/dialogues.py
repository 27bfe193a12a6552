"""Repair of conversations whose turns are missing, repeated, cut off or out of order.

A sound conversation has an optional system turn, then user and assistant turns
in alternation: `(s?(ua)+)?` by the roles' initials. The turns are aligned with
such strings of every feasible length by edit distance; only a band around the
diagonal is computed, as wide as the cheapest alignment so far allows. Of the
cheapest repairs, the one whose log of edits comes first is taken.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from ecglake.llm import text as tx
from ecglake.session import ship_package

KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
SOUND, BLANK, DUPLICATE, TRUNCATED = ".bdt"
ROLES = {"u": "user", "a": "assistant"}
FOLLOWS = ("su", "ua", "au")

# What a conversation looks like after some turns, and the roles that it then still needs.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
MISSING = {START: "", AFTER_SYSTEM: "ua", AFTER_USER: "a", AFTER_ASSISTANT: ""}

# Turns aligned at once. Longer conversations are aligned part by part, which gives the same repair.
PART = 16

_NEVER = 1 << 40


def _targets(state: int, size: int) -> list[tuple[str, int]]:
    """Strings of `size` roles that may follow a state, and the states they lead to."""
    if not size:
        return [("", state)]
    ends = {"s": AFTER_SYSTEM, "u": AFTER_USER, "a": AFTER_ASSISTANT}
    plain = (("au" if state == AFTER_USER else "ua") * size)[:size]
    return [(t, ends[t[-1]]) for t in ([plain, "s" + plain[:-1]] if state == START else [plain])]


def align(roles: str, faults: str, target: str, limit: int = _NEVER) -> tuple[int, str] | None:
    """Cost and log of the cheapest edits that turn the roles into the target; None if they cost more than `limit`.

    Of equally cheap edits the log that comes first in ASCII order is returned.
    Nothing is inserted after the last turn. Blank and duplicate turns must go.
    """
    m, n = len(roles), len(target)

    def least(shift: int) -> int:
        """Cost of leaving the diagonal by `shift` and of reaching the target's end from there."""
        ways = (shift, n - m - shift)
        return sum(w * INSERT_COST if w > 0 else -w * DELETE_COST for w in ways)

    band = [shift for shift in range(-m, n + 1) if least(shift) <= limit]
    if not band or not band[0] <= 0 <= band[-1]:
        return None
    matches = []  # per turn: the edit and its cost for each role that the turn can give
    for role, fault in zip(roles, faults, strict=True):
        extra = TRUNCATED_COST if fault == TRUNCATED else 0
        given = {r: (REROLE, REROLE_COST + extra) for r in ROLES} | ({role: (KEEP, extra)})
        matches.append({} if fault in (BLANK, DUPLICATE) else given)
    rest = [[_NEVER] * (n + 2) for _ in range(m + 1)]  # cost of all edits from a turn and a target role on
    rest[m][n] = 0
    for i in range(m - 1, -1, -1):
        row, below, match = rest[i], rest[i + 1], matches[i]
        for j in range(min(n, i + band[-1]), max(0, i + band[0]) - 1, -1):
            cost = DELETE_COST + below[j]
            if j < n:
                role = target[j]
                if role in match:
                    cost = min(cost, match[role][1] + below[j + 1])
                if role in ROLES:
                    cost = min(cost, INSERT_COST + row[j + 1])
            row[j] = cost
    if rest[0][0] > limit:
        return None
    log, i, j = [], 0, 0
    while i < m:
        role = target[j] if j < n else ""
        if rest[i][j] == DELETE_COST + rest[i + 1][j]:
            edit, i = DELETE, i + 1
        elif role in ROLES and rest[i][j] == INSERT_COST + rest[i][j + 1]:
            edit, j = INSERT, j + 1
        else:
            edit, i, j = matches[i][role][0], i + 1, j + 1
        log.append(edit)
    return rest[0][0], "".join(log)


@lru_cache(maxsize=1 << 14)
def best_edits(roles: str, faults: str, state: int) -> dict[int, tuple[int, str, str]]:
    """Cost, log and resulting roles of the best repair of some turns, for each state it may lead to.

    Lengths near the number of turns are tried first; what they cost narrows the band for all others.
    """
    best: dict[int, tuple[int, str, str]] = {}
    for size in sorted(range(2 * len(roles) + 3), key=lambda n: abs(n - len(roles))):
        for target, end in _targets(state, size):
            known = best.get(end, (_NEVER, "", ""))
            found = align(roles, faults, target, known[0])
            if found:
                best[end] = min(known, (*found, target))
    return best


class _Way:
    """A cheapest repair so far that leads to one state. Logs are chained, so that ways share their common past."""

    def __init__(self, cost: int = 0, place: int = 0, log: tuple | None = None, digest=None):
        self.cost, self.place, self.log, self.digest = cost, place, log, digest or hashlib.sha256()

    def full_log(self) -> str:
        parts, log = [], self.log
        while log:
            log, part = log
            parts.append(part)
        return "".join(reversed(parts))


class _Repair:
    """One conversation, read turn by turn. It holds at most PART turns at a time, and the log of edits."""

    def __init__(self):
        self.counts = {"gaps": 0, "blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0}
        self.ways = {START: _Way()}
        self.part: list[tuple[str, str, str]] = []
        self.last_role = self.last_turn = None

    def add(self, turn: int | None, role: str, text: str, fault: str) -> None:
        if len(self.part) == PART:
            self._align(last=False)
        if turn is not None:
            self.counts["gaps"] += max(0, turn - self.last_turn - 1) if self.last_turn is not None else 0
            self.last_turn = turn
        self.counts["illegal"] += self.last_role is not None and self.last_role + role[:1] not in FOLLOWS
        self.last_role = role[:1]
        for name, mark in (("blank", BLANK), ("duplicate", DUPLICATE), ("truncated", TRUNCATED)):
            self.counts[name] += fault == mark
        self.part.append((fault, role, text))

    def _align(self, last: bool) -> None:
        """Extend the ways by the held turns. At the end, missing roles are inserted and only the best way stays.

        All logs cover the same turns, and none is the beginning of another. So
        two ways compare like their earlier parts, by `place`, unless these are the same.
        """
        roles = "".join(role[:1] or "?" for _, role, _ in self.part)
        faults = "".join(fault for fault, _, _ in self.part)
        found: dict[int, tuple] = {}
        for state, way in self.ways.items():
            for end, (cost, log, target) in best_edits(roles, faults, state).items():
                missing = MISSING[end] if last else ""
                option = (way.cost + cost + INSERT_COST * len(missing), way.place, log + INSERT * len(missing), state, target + missing)
                goal = START if last else end
                found[goal] = min(found.get(goal, option), option)
        order = sorted((place, log) for _, place, log, _, _ in found.values())
        self.ways = {
            end: _Way(cost, order.index((place, log)), (self.ways[state].log, log), self._digest(state, log, target))
            for end, (cost, place, log, state, target) in found.items()}
        self.part = []

    def _digest(self, state: int, log: str, target: str):
        """Digest of the repaired turns up to the end of the held ones; a line break stands between two turns."""
        digest, turns, gap = self.ways[state].digest.copy(), iter(self.part), "" if state == START else "\n"
        roles = iter(target)
        for edit in log:
            _, role, text = next(turns) if edit != INSERT else ("", "", "")
            if edit != DELETE:
                given = next(roles)
                digest.update(f"{gap}{role if edit == KEEP else ROLES[given]}:{text}".encode())
                gap = "\n"
        return digest

    def result(self) -> list:
        self._align(last=True)
        way = self.ways[START]
        return [*self.counts.values(), way.cost, way.full_log(), way.digest.hexdigest()]


def marked_turns(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """The turns, each conversation in one partition and in order, with their first fault: key, turn, role, text, fault.

    Turns are ordered by number, null first, then by role and text. Null roles and
    texts count as empty. A turn is blank without a character other than white
    space, duplicate if its role and text occurred before, truncated if its last
    character other than white space isn't `.`, `!` or `?`.
    """
    rows = turns.select(F.col(key).alias("key"), F.col("turn").cast("long").alias("turn"),
                        *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text"))).repartition("key")
    order = [F.asc_nulls_first("turn"), "role", "text"]
    again = F.row_number().over(Window.partitionBy("key", "role", F.sha2("text", 256)).orderBy(F.asc_nulls_first("turn"))) > 1
    trimmed = F.btrim("text", F.lit(tx.SEPARATOR_CHARS))
    fault = (F.when(trimmed == "", BLANK).when(F.col("again"), DUPLICATE)
             .when(~F.right(trimmed, F.lit(1)).isin(".", "!", "?"), TRUNCATED).otherwise(SOUND))
    return rows.withColumn("again", again).withColumn("fault", fault).drop("again").sortWithinPartitions("key", *order)


def repair(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """Faults and cheapest repair of each conversation.

    `turns` has the columns key, turn, role and text; others are ignored. Returns
    key; gaps, the turn numbers missing between the first and the last; blank,
    duplicate and truncated turns, each counted by its first fault; illegal, the
    neighbours whose roles can't follow each other; cost of the repair; audit, the
    initials of its edits in order (Keep, Rerole, Delete, Insert); and
    repaired_sha256, the digest of the repaired conversation's `role:text` lines.
    Rows without key are one conversation.

    Turns are moved once and then streamed, so memory doesn't depend on a
    conversation's length. Its log and its digest are single values that need all turns
    in order, which is why a conversation is never split over tasks.
    """
    ship_package(turns.sparkSession)
    counts = [T.StructField(c, T.LongType()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    schema = T.StructType([T.StructField(key, turns.schema[key].dataType), *counts,
                           T.StructField("audit", T.StringType()), T.StructField("repaired_sha256", T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, repaired, kind = None, None, None
        for batch in batches:
            done, kind = [], batch.schema.field("key").type
            for name, *turn in zip(*(batch.column(c).to_pylist() for c in ("key", "turn", "role", "text", "fault")), strict=True):
                if repaired is None or name != current:
                    if repaired:
                        done.append([current, *repaired.result()])
                    current, repaired = name, _Repair()
                repaired.add(*turn)
            yield _rows(done, kind)
        if repaired:
            yield _rows([[current, *repaired.result()]], kind)

    def _rows(done: list[list], kind: pa.DataType) -> pa.RecordBatch:
        types = [kind] + [pa.int64()] * 6 + [pa.string()] * 2
        columns = zip(*done, strict=True) if done else [[]] * len(types)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], schema.names)

    return marked_turns(turns, key).mapInArrow(run, schema)
