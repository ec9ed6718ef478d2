"""Conversation repair against an exhaustive search; the turns are made up for the test."""

import hashlib
import heapq
import random
import re

from orderlens.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, cost string, audit string, conv string"
SOUND = re.compile("(s?(ua)+)?")


def searched(rows):
    """Cheapest edits by trying all in order of (cost, audit): (cost, audit, repaired turns)."""
    todo = [(0, "", 0, ())]
    while todo:
        cost, audit, at, made = heapq.heappop(todo)
        if at == len(rows) and SOUND.fullmatch("".join(role[:1] or "-" for role, _ in made)):
            return cost, audit, made
        if cost > 3 * len(rows):
            continue
        for role in ("user", "assistant"):
            heapq.heappush(todo, (cost + 2, audit + "I", at, (*made, (role, ""))))
        if at < len(rows):
            role, text, fault = rows[at]
            heapq.heappush(todo, (cost + 3, audit + "D", at + 1, made))
            if fault in ("good", "truncated"):
                extra = fault == "truncated"
                heapq.heappush(todo, (cost + extra, audit + "K", at + 1, (*made, (role, text))))
                for other in ("user", "assistant"):
                    heapq.heappush(todo, (cost + 2 + extra, audit + "R", at + 1, (*made, (other, text))))


def described(rows):
    """Rows of one conversation in order with their first fault."""
    seen, made = set(), []
    for _, role, text in rows:
        role, text = role or "", text or ""
        said = text.strip(" \t\n\x0b\x0c\r")
        fault = "blank" if not said else "duplicate" if (role, text) in seen else "good" if said[-1] in ".!?" else "truncated"
        seen.add((role, text))
        made.append((role, text, fault))
    return made


def test_repairs_match_an_exhaustive_search(spark):
    rng = random.Random(6)
    roles, texts = ["user", "assistant", "user", "assistant", "system", "tool", None], ["Yes.", "No!\n", "Well", "Good?", " \t", None, "é"]
    talks = {None: [(0, "user", "Hi."), (1, "assistant", "Hi!")], 0: [(None, "user", "First."), (5, "assistant", "Last.")]}
    for conv in range(1, 120):
        turns = sorted(rng.sample(range(12), rng.randint(1, 5)))
        talks[conv] = [(turn, rng.choice(roles), rng.choice(texts)) for turn in turns]
    rows = [(conv, *row, "x", "y", "z") for conv, talk in talks.items() for row in talk]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    every = spark.createDataFrame([(conv,) for conv in [*talks, 777, 777]], "conv_id long")
    found = {r.conv_id: r for r in conversations.repair(table, every).collect()}
    assert set(found) == {*talks, 777}
    for conv, talk in talks.items():
        row, facts = found[conv], described(talk)
        cost, audit, made = searched(facts)
        assert (row.cost, row.audit) == (cost, audit), talk
        assert row.repaired_sha256 == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in made).encode()).hexdigest()
        assert (row.blank, row.duplicate, row.truncated) == tuple(sum(f == kind for _, _, f in facts) for kind in ("blank", "duplicate", "truncated"))
        turns = {t for t, _, _ in talk if t is not None}
        assert row.gaps == max(turns) - min(turns) + 1 - len(turns)
        initials = [role[:1] for role, _, _ in facts]
        assert row.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    assert tuple(found[777])[1:] == (0,) * 6 + ("", hashlib.sha256(b"").hexdigest())


def test_long_conversation_and_repeated_turns(spark):
    rows = [(1, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.", "", "", "") for i in range(5000) if i % 9]
    rows += [(2, 3, "user", "Same.", "", "", "")] * 3 + [(2, 3, "assistant", "Other.", "", "", "")]
    found = {r.conv_id: r for r in conversations.repair(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found[1].gaps == 5000 - len([i for i in range(5000) if i % 9]) - 1 and found[1].illegal > 0
    assert found[2].duplicate == 2 and found[2].gaps == 0
    assert conversations.repair(spark.createDataFrame([], SCHEMA)).count() == 0
