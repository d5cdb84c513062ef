"""Repairs compared with trying all edits of small conversations; the turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
from functools import cache

from corpflow.llm.conversation_repair import repair, repair_reports, tight_edits

SOUND = re.compile(r"(s?(ua)+)?")
WHITE = " \t\n\x0b\x0c\r"


def faults(turns):
    seen, found = set(), []
    for _, role, text in turns:
        core = text.strip(WHITE)
        found.append("blank" if not core else "duplicate" if (role, text) in seen else "" if core[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return found


def best_edits(turns):
    """Tries every edit of every turn, and turns put in anywhere."""
    found = faults(turns)

    @cache
    def rest(at, roles):
        """(cost, edits) of the cheapest way on, given the initials of the roles that stand already."""
        options = []
        if SOUND.fullmatch(roles) and at == len(turns):
            options.append((0, ""))
        for initial in "ua":
            if len(roles) < 2 * len(turns) + 2 and re.fullmatch(r"s?(ua)*u?", roles + initial):
                cost, edits = rest(at, roles + initial)
                options.append((cost + 2, "I" + edits))
        if at < len(turns):
            own, late = turns[at][1][:1], found[at] == "truncated"
            cost, edits = rest(at + 1, roles)
            options.append((cost + 3, "D" + edits))
            if found[at] in ("", "truncated"):
                for name, price, initial in (("K", 0, own), ("R", 2, "u"), ("R", 2, "a")):
                    if re.fullmatch(r"s?(ua)*u?", roles + initial) and initial:
                        cost, edits = rest(at + 1, roles + initial)
                        options.append((cost + price + late, name + edits))
        return min(options, default=(10 ** 6, ""))

    return rest(0, "")


def conversation(rng, size):
    texts = ["Yes.", "No!", "and then", "", "  \x0b", "Fine? ", "cut\x1c", "What?\n"]
    turns = [(rng.choice([None, *range(size)]), rng.choice(["system", "user", "user", "assistant", "assistant", "tool", " "]),
              rng.choice(texts) + (str(rng.randrange(9)) + "." if rng.random() < 0.5 else "")) for _ in range(size)]
    turns += [rng.choice(turns)] if turns and rng.random() < 0.4 else []
    return sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2][:100], hashlib.sha256(t[2].encode()).hexdigest()))


def apply(turns, edits):
    """The repaired turns: whatever doesn't keep its role takes the one that is due."""
    out, left = [], list(turns)
    for edit in edits:
        _, role, text = (None, "", "") if edit == "I" else left.pop(0)
        if edit != "D":
            due = "assistant" if out and out[-1][0][0] == "u" else "user"
            out.append((role if edit == "K" else due, text))
    assert not left and SOUND.fullmatch("".join(role[0] for role, _ in out))
    return out


def codes(turns):
    names = ("", "truncated", "duplicate", "blank")
    return bytes("sua".find(role[0]) % 4 * 4 + names.index(fault) for (_, role, _), fault in zip(turns, faults(turns), strict=True))


def test_edits_match_trying_all():
    rng = random.Random(5)
    for _ in range(1500):
        turns = conversation(rng, rng.randrange(8))
        assert tight_edits(codes(turns))[0] == best_edits(turns)[1]


def test_reports_match_one_by_one(spark):
    """One conversation has half of all turns, so it runs across many tasks."""
    rng = random.Random(6)
    data = {k: conversation(rng, rng.randrange(1, 9)) for k in range(60)}
    data[7] = conversation(rng, 400)
    rows = [(k, turn, None if role == " " else role, None if text == " " else text, k) for k, turns in data.items() for turn, role, text in turns]
    rng.shuffle(rows)
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, stretch long").repartition(5)
    got = {row["conv_id"]: row.asDict() for row in repair_reports(frame).collect()}
    assert set(got) == set(data)
    for k, turns in data.items():
        found, edits = faults(turns), tight_edits(codes(turns))[0]
        known = [t for t, _, _ in turns if t is not None]
        lines = [f"{role}:{text}" for role, text in apply(turns, edits)]
        late = sum(f == "truncated" and e != "D" for f, e in zip(found, edits.replace("I", ""), strict=True))
        assert got[k] == {
            "conv_id": k, "gaps": max(known) - min(known) + 1 - len(set(known)) if known else 0,
            **{name: found.count(name) for name in ("blank", "duplicate", "truncated")},
            "illegal": sum(a[1][0] + b[1][0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:], strict=False)),
            "cost": sum({"K": 0, "R": 2, "D": 3, "I": 2}[e] for e in edits) + late, "audit": edits,
            "repaired_sha256": hashlib.sha256("\n".join(lines).encode()).hexdigest()}


def test_odd_tables(spark):
    schema = "conv_id long, turn long, role string, text string"
    assert repair(spark.createDataFrame([], schema)).count() == 0
    assert repair_reports(spark.createDataFrame([], schema)).count() == 0
    got = repair_reports(spark.createDataFrame([(None, None, None, None), (1, 1, "user", "Long. " * 200_000)] + [(2, 1, "user", "Hi.")] * 3, schema))
    assert {row["conv_id"]: (row["audit"], row["gaps"]) for row in got.collect()} == {None: ("D", 0), 1: ("KI", 0), 2: ("KDDI", 0)}
