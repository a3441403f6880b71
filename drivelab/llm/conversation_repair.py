"""Conversation repair: the cheapest edits after which a chat alternates between user and assistant.

A repaired conversation is empty or has an optional system turn, then user and
assistant turns in pairs.  A role counts by its first letter.  Each turn is
kept (K), given the other speaker's role (R) or deleted (D), and empty turns
can be inserted (I).  A first pass over a conversation's turns, last to first,
gives the least cost from every place.  Many repairs can cost the least; the
one whose letters sort first is found by prefix doubling: edits are ranked by
the least one, two, four ... letters that follow, each ranking built from the
one before through pointers that double in reach, and those pointers then
spell out the whole repair.

Spark sorts the turns; a task reads one conversation after another as a
stream.  It holds some hundred bytes for each turn of the current one, and no
texts, as the turns come twice: first without text, to decide, then with it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DELETE, INSERT, KEEP, REROLE = "DIKR"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5
_NEVER = 1 << 60

# What the repaired turns so far allow next: nothing yet, after the system turn, after a user turn, after an assistant turn.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_ENDS = (_START, _ASSISTANT)
# Where each speaker may come, and the state after it.
_AFTER = {"s": {_START: _SYSTEM}, "u": {_START: _USER, _SYSTEM: _USER, _ASSISTANT: _USER}, "a": {_USER: _ASSISTANT}}
_NEXT_SPEAKER = {state: role for role in ("user", "assistant") for state in _AFTER[role[0]]}

_BLANKS = r"[\x20\x09-\x0D]"


def text_fault(text: Column) -> Column:
    """``blank`` for a text without a visible character, ``truncated`` if the last such one isn't ``.``, ``!`` or ``?``."""
    shown = F.regexp_replace(text, f"{_BLANKS}+$", "")
    return F.when(shown == "", "blank").when(~F.right(shown, F.lit(1)).isin(".", "!", "?"), "truncated")


def edit_arcs(initials: list[str], faults: list[str | None]) -> tuple[int, np.ndarray]:
    """The least cost, and all edits of a cheapest repair: rows of (from, letter, to).

    Place 4 * i + s is state s before turn i; letters are their ASCII codes.
    """
    n = len(initials)
    later = [0 if s in _ENDS else _NEVER for s in range(4)]
    arcs = []
    for i in range(n, -1, -1):
        steps: list[list[tuple[int, str, int]]] = [[] for _ in range(4)]
        if i < n:
            extra = TRUNCATED_COST if faults[i] == "truncated" else 0
            for s in range(4):
                steps[s].append((DELETE_COST + later[s], DELETE, 4 * i + 4 + s))
                if faults[i] not in ("blank", "duplicate"):
                    kept = _AFTER.get(initials[i], {}).get(s)
                    if kept is not None:
                        steps[s].append((extra + later[kept], KEEP, 4 * i + 4 + kept))
                    other = _AFTER[_NEXT_SPEAKER[s][0]][s]
                    steps[s].append((REROLE_COST + extra + later[other], REROLE, 4 * i + 4 + other))
        cost = [min((c for c, _, _ in step), default=_NEVER) for step in steps] if i < n else later
        inserted = [_AFTER[_NEXT_SPEAKER[s][0]][s] for s in range(4)]
        # Insertions never pay twice in a cycle, so three rounds reach every state.
        best = list(cost)
        for _ in range(3):
            best = [min(best[s], INSERT_COST + best[inserted[s]]) for s in range(4)]
        for s in range(4):
            steps[s].append((INSERT_COST + best[inserted[s]], INSERT, 4 * i + inserted[s]))
            arcs += [(4 * i + s, ord(letter), to) for c, letter, to in steps[s] if c == best[s] < _NEVER]
        later = best
    return later[_START], np.array(arcs, np.int64).reshape(-1, 3)


def least_audit(initials: list[str], faults: list[str | None]) -> tuple[int, str]:
    """The least cost, and the letters of the cheapest repair that sorts first."""
    cost, arcs = edit_arcs(initials, faults)
    n, ends = len(initials), np.array([4 * len(initials) + s for s in _ENDS])
    # Both ends lead to themselves by a letter before all others, so each repair goes on for ever.
    arcs = np.vstack([arcs[~np.isin(arcs[:, 0], ends)], np.column_stack([ends, np.zeros(2, np.int64), ends])])
    start, rank, reach = arcs[:, 0], arcs[:, 1], arcs[:, 2].copy()
    letters, jumps, length = arcs[:, 1], [], 1
    best = np.zeros(4 * n + 4, np.int64)
    while True:
        order = np.lexsort((rank, start))
        first = order[np.unique(start[order], return_index=True)[1]]
        best[start[first]] = first
        jumps.append(reach[best])
        # A repair inserts at most two turns beside each place.
        if length > 3 * n + 3:
            break
        rank = np.unique(rank * (int(rank.max()) + 1) + rank[best[reach]], return_inverse=True)[1]
        reach, length = jumps[-1][reach], 2 * length
    places = np.array([_START])
    for jump in jumps:
        places = np.concatenate([places, jump[places]])
    audit = letters[best[places]]
    return cost, bytes(audit[audit > 0].astype(np.uint8)).decode()


def _repair(rows: Iterator[dict]) -> Iterator[tuple]:
    """Turns with their edits, from rows sorted by conversation, each first without and then with texts."""
    current, audit, state = None, "", _START
    initials: list[str] = []
    faults: list[str | None] = []
    seen: set[bytes] = set()
    at = place = 0

    def inserts() -> Iterator[tuple]:
        nonlocal at, place, state
        while audit[at : at + 1] == INSERT:
            role = _NEXT_SPEAKER[state]
            yield current, place, INSERT, None, None, None, role, ""
            at, place, state = at + 1, place + 1, _AFTER[role[0]][state]

    deciding = False
    for row in rows:
        if row["pass"] == 0:
            if not deciding:
                current, deciding = row["conv_id"], True
                initials, faults, seen = [], [], set()
            fault = row["fault"]
            if fault != "blank" and row["digest"] in seen:
                fault = "duplicate"
            seen.add(row["digest"])
            initials.append(row["role"][:1])
            faults.append(fault)
            continue
        if deciding:
            audit, deciding, at, place, state, turn = least_audit(initials, faults)[1], False, 0, 0, _START, 0
        yield from inserts()
        edit, fault = audit[at], faults[turn]
        role = row["role"] if edit in (KEEP, DELETE) else _NEXT_SPEAKER[state]
        yield current, place, edit, fault, row["turn"], row["role"], role, row["text"]
        at, place, turn = at + 1, place + 1, turn + 1
        if edit != DELETE:
            state = _AFTER[role[:1]][state]
        if turn == len(faults):
            yield from inserts()


def _batches(rows: Iterator[tuple], schema: pa.Schema, most_rows: int = 500, most_chars: int = 1 << 23) -> Iterator[pa.RecordBatch]:
    held, chars = [], 0
    for row in rows:
        held.append(row)
        chars += sum(len(v) for v in row if isinstance(v, str))
        if len(held) >= most_rows or chars >= most_chars:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, chars = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


_REPAIRED = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("edit", pa.string()), ("fault", pa.string()),
                       ("turn", pa.int64()), ("old_role", pa.string()), ("role", pa.string()), ("text", pa.string())])


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The turns of all conversations with the edits that repair them; ``turns`` has conv_id, turn, role and text.

    Returns conv_id, place (from 0), edit (K, R, D or I), fault, turn, old_role, role and text.  Turns to delete are
    listed too; inserted ones have no turn, fault or old role.  The first of these faults counts: ``blank``,
    ``duplicate`` (role and text as in an earlier turn; must be deleted like a blank one), ``truncated`` (costs more to
    leave in).  Turns follow their number, nulls first; those of one number follow role and text digest.  Null roles and texts
    count as one space; turns with a null conv_id form one conversation.

    A conversation's rows come one after another in one partition, so a streaming step such as
    ``conversation_reports`` can follow without another shuffle.
    """
    role, text = (F.coalesce(F.col(c), F.lit(" ")) for c in ("role", "text"))
    known = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                         role.alias("role"), text.alias("text"))
    known = known.withColumn("digest", F.unhex(F.md5(F.concat_ws(":", F.length("role").cast("string"), "role", "text"))))
    twice = F.explode(F.array(
        F.struct(F.lit(0).alias("pass"), text_fault(F.col("text")).alias("fault"), F.lit(None).cast("string").alias("text")),
        F.struct(F.lit(1).alias("pass"), F.lit(None).cast("string").alias("fault"), F.col("text"))))
    rows = known.select("conv_id", "turn", "role", "digest", twice.alias("p")).select("conv_id", "turn", "role", "digest", "p.*")
    return (rows.repartition("conv_id").sortWithinPartitions("conv_id", "pass", F.asc_nulls_first("turn"), "role", "digest")
            .mapInArrow(lambda batches: _batches(_repair(_rows(batches)), _REPAIRED),
                        "conv_id long, place long, edit string, fault string, turn long, old_role string, role string, text string"))


_REPORT = pa.schema([("conv_id", pa.int64()), *((name, pa.int64()) for name in (
    "gaps", "blank", "duplicate", "truncated", "illegal", "cost")), ("audit", pa.string()), ("repaired_sha256", pa.string())])


def _report(rows: Iterator[dict]) -> Iterator[tuple]:
    costs = {KEEP: 0, REROLE: REROLE_COST, DELETE: DELETE_COST, INSERT: INSERT_COST}
    row = next(rows, None)
    while row is not None:
        conv_id, edits, digest, lines = row["conv_id"], [], hashlib.sha256(), 0
        found = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        illegal = cost = numbers = 0
        least = last = before = None
        while True:
            edit, fault = row["edit"], row["fault"]
            edits.append(edit)
            cost += costs[edit] + (TRUNCATED_COST if fault == "truncated" and edit != DELETE else 0)
            if fault:
                found[fault] += 1
            if edit != INSERT:
                if before is not None and before + row["old_role"][:1] not in ("su", "ua", "au"):
                    illegal += 1
                before = row["old_role"][:1]
                if row["turn"] is not None and row["turn"] != last:
                    least, last, numbers = row["turn"] if least is None else least, row["turn"], numbers + 1
            if edit != DELETE:
                digest.update(f"{chr(10) if lines else ''}{row['role']}:{row['text']}".encode())
                lines += 1
            row = next(rows, None)
            if row is None or row["place"] == 0:
                break
        gaps = 0 if least is None else last - least + 1 - numbers
        yield conv_id, gaps, *found.values(), illegal, cost, "".join(edits), digest.hexdigest()


def conversation_reports(repaired: DataFrame) -> DataFrame:
    """One row per conversation of ``repair_conversations``, whose result must come here as it is.

    gaps: missing turn numbers between the least and the greatest; blank, duplicate and truncated turns; illegal:
    neighbours (before the repair) other than system-user, user-assistant and assistant-user; cost; audit: the edits'
    letters in order; repaired_sha256: of the repaired turns as lines ``role:text``.
    """
    counts = ", ".join(f"{f.name} long" for f in _REPORT if f.type == pa.int64())
    return repaired.mapInArrow(lambda batches: _batches(_report(_rows(batches)), _REPORT),
                               f"{counts}, audit string, repaired_sha256 string")
