"""Repair the structure of conversations at the least cost.

A sound conversation is empty, or an optional system turn followed by turns of
user and assistant in alternation, the last one the assistant's.  Rows may be
kept, given another role or deleted, and empty turns may be inserted.

The cheapest edits are found by depth-first branch and bound over an explicit
stack.  A node is a place in the conversation and what the turns so far allow
next.  A lower bound on the cost of the rest, the best repair so far and, per
node, the best way to reach it cut off worse beginnings; when the stack is
empty, the best repair is proved.  Costs are compared first, then the edits'
initials, so that ties have one outcome.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.rows import stored, stream_rows

#: Costs of the edits, and of a truncated row that stays.
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 2, 3, 2, 1

#: What the turns so far allow: the role initial of the next turn leads to the next state.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
#: Whether a conversation may end in a state.
SOUND = (True, False, False, True)
ROLES = {"u": "user", "a": "assistant"}

#: Faults of a row, by the first that applies.
GOOD, BLANK, DUPLICATE, CUT = "gbdt"
SPACES = " \t\n\x0b\x0c\r"
#: Conversations of up to this many rows are remembered by their roles and faults, for a hundred bytes a row.
REMEMBERED_ROWS, REMEMBERED = 24, 50_000

Row = tuple[str, str]


def moves(row: Row | None, state: int) -> list[tuple[str, int, int, int]]:
    """Edits open at a row (None at the end): initial, cost, rows taken, next state."""
    spoken, into = next((initial, to) for initial, to in NEXT[state].items() if initial in ROLES)
    made = [("I", INSERT, 0, into)]
    if row:
        role, fault = row
        made.append(("D", DELETE, 1, state))
        if fault not in (BLANK, DUPLICATE):
            extra = TRUNCATED if fault == CUT else 0
            if role in NEXT[state]:
                made.append(("K", KEEP + extra, 1, NEXT[state][role]))
            if role != spoken:
                made.append(("R", REROLE + extra, 1, into))
    return made


def suffix_bounds(rows: list[Row]) -> list[list[int]]:
    """Least cost of repairing the rest from each place and state, if conversations could end anywhere."""
    bounds = [[0] * len(NEXT)]
    for row in reversed(rows):
        after = bounds[-1]
        taken = [min(cost + after[to] for _, cost, step, to in moves(row, state) if step) for state in range(len(NEXT))]
        # Two insertions lead from any state to all others that can follow it.
        for _ in range(2):
            taken = [min(taken[state], INSERT + taken[moves(None, state)[0][3]]) for state in range(len(NEXT))]
        bounds.append(taken)
    return bounds[::-1]


def cheapest_edits(rows: list[Row]) -> tuple[int, str]:
    """(cost, audit): the least cost of a repair and its edits' initials, the ASCII-least among equals.

    ``rows`` are pairs of a role's initial and a fault.
    """
    bounds = suffix_bounds(rows)
    best = (DELETE * len(rows), "D" * len(rows))
    reached: dict[tuple[int, int], tuple[int, str]] = {}
    stack = [(0, "", 0, START)]
    while stack:
        cost, audit, at, state = stack.pop()
        known = reached.get((at, state))
        if (known and known <= (cost, audit)) or (cost + bounds[at][state], audit) > best:
            continue
        reached[at, state] = (cost, audit)
        if at == len(rows) and SOUND[state]:
            best = min(best, (cost, audit))
        following = [
            (cost + price + bounds[at + step][to], initial, cost + price, at + step, to)
            for initial, price, step, to in moves(rows[at] if at < len(rows) else None, state)
        ]
        # The most promising edit is taken up first.
        stack += [(price, audit + initial, place, to) for _, initial, price, place, to in sorted(following, reverse=True)]
    return best


@lru_cache(REMEMBERED)
def _remembered(code: str) -> tuple[int, str]:
    return cheapest_edits(list(zip(code[::2], code[1::2])))


def _ordered(rows: DataFrame, *columns: str) -> DataFrame:
    """Conversations whole and in order of turn, NULL first; rows of one turn are in order of their hash."""
    return rows.repartition("conv").sortWithinPartitions("conv", F.col("turn").asc_nulls_first(), "hash").select(*columns)


def _read(conversations: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    rows = conversations.select(
        F.col(conversation).alias("conv"),
        F.col(turn).cast("long").alias("turn"),
        F.coalesce(F.col(role), F.lit("")).alias("role"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
    )
    return rows.withColumn("hash", F.md5(F.concat(F.octet_length("role").cast("string"), F.lit(":"), "role", "text")))


def plan_repairs(rows: DataFrame) -> DataFrame:
    """One row per conversation: ``gaps``, counts of faults, ``cost`` and ``audit``."""
    last = F.substring(F.rtrim("text", F.lit(SPACES)), -1, 1)
    fault = F.when(last == "", BLANK).when(last.isin(".", "!", "?"), GOOD).otherwise(CUT)
    kind = rows.schema["conv"].dataType.simpleString()

    def plan(found: Iterator[tuple]) -> Iterator[tuple]:
        conv, code, seen, turns, started = None, [], set(), set(), False

        def planned() -> tuple:
            faults = Counter(fault for _, fault in code)
            roles = [role for role, _ in code]
            illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
            # Roles that fit nowhere are alike to the search, which makes more conversations equal.
            plain = [(role if role in ("s", "u", "a") else "-", fault) for role, fault in code]
            short = len(plain) <= REMEMBERED_ROWS
            cost, audit = _remembered("".join(a + b for a, b in plain)) if short else cheapest_edits(plain)
            gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
            return conv, gaps, faults[BLANK], faults[DUPLICATE], faults[CUT], illegal, cost, audit

        for new, turn, role, state, text_hash in found:
            if not started or new != conv:
                if started:
                    yield planned()
                conv, code, seen, turns, started = new, [], set(), set(), True
            code.append((role, DUPLICATE if state != BLANK and text_hash in seen else state))
            seen.add(text_hash)
            if turn is not None:
                turns.add(turn)
        if started:
            yield planned()

    marked = rows.select("conv", "turn", F.substring("role", 1, 1).alias("initial"), fault.alias("fault"), "hash")
    return stream_rows(
        _ordered(marked, "conv", "turn", "initial", "fault", "hash"),
        plan,
        f"conv {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string",
    )


def repaired_turns(rows: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: (conv, place, role, text), each conversation whole and in order."""
    kind = rows.schema["conv"].dataType.simpleString()

    def apply(found: Iterator[tuple]) -> Iterator[tuple]:
        edits, at, place, state = "", 0, 0, START
        for conv, role, text, audit in found:
            if audit is not None:  # a conversation's plan comes before its rows
                edits, at, place, state = audit, 0, 0, START
            due = audit is None
            # The edit of this row, and any insertions that follow it.
            while at < len(edits) and (due or edits[at] == "I"):
                edit, at = edits[at], at + 1
                if edit != "D":
                    spoken = role[0] if edit == "K" else next(initial for initial in NEXT[state] if initial in ROLES)
                    yield conv, place, role if edit == "K" else ROLES[spoken], "" if edit == "I" else text
                    place, state = place + 1, NEXT[state][spoken]
                due = due and edit == "I"

    marks = plans.select("conv", "audit")
    both = rows.unionByName(marks, allowMissingColumns=True)
    both = both.repartition("conv").sortWithinPartitions("conv", F.col("audit").isNull(), F.col("turn").asc_nulls_first(), "hash")
    return stream_rows(both.select("conv", "role", "text", "audit"), apply, f"conv {kind}, place long, role string, text string")


def turn_hashes(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation written as ``role:text`` lines; texts are read one by one."""
    kind = turns.schema["conv"].dataType.simpleString()

    def digest(found: Iterator[tuple]) -> Iterator[tuple]:
        conv, made = None, None
        for new, place, role, text in found:
            if place == 0:
                if made:
                    yield conv, made.hexdigest()
                conv, made = new, hashlib.sha256()
            else:
                made.update(b"\n")
            made.update(f"{role}:{text}".encode())
        if made:
            yield conv, made.hexdigest()

    return stream_rows(turns, digest, f"conv {kind}, repaired_sha256 string")


def repair(
    conversations: DataFrame,
    every: DataFrame | None = None,
    conversation: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """Faults, cheapest edits and the hash of the repaired turns of every conversation.

    A row is blank if its text has nothing but ASCII white space, a duplicate
    if an earlier row of its conversation has the same role and text, and
    truncated if its last other character ends no sentence; the first of these
    counts.  NULL roles and texts count as empty, and rows without a
    conversation form one.  Conversations of ``every`` (one column of ids)
    that have no rows are reported with zeros.  A conversation is planned in
    one task, which holds some bytes per row; texts are streamed.
    """
    rows = _read(conversations, conversation, turn, role, text)
    plans = stored(plan_repairs(rows))
    hashes = turn_hashes(repaired_turns(rows, plans)).withColumnRenamed("conv", "of")
    ids = every.select(F.col(every.columns[0]).alias("id")).distinct() if every else plans.select(F.col("conv").alias("id"))
    joined = ids.join(plans, ids["id"].eqNullSafe(plans["conv"]), "left").join(hashes, F.col("id").eqNullSafe(F.col("of")), "left")
    numbers = [F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    empty = F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256))
    return joined.select(F.col("id").alias(conversation), *numbers, F.coalesce("audit", F.lit("")).alias("audit"), empty.alias("repaired_sha256"))
