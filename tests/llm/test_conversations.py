"""Conversation repair against every possible edit of short conversations. All turns are made up for the test."""

import hashlib
import itertools
import random
import re

from laudex.llm import conversations as c

SCHEMA = "conv_id long, turn long, role string, text string"


def brute_force(rows):
    """Cheapest edits of ``(role, text, fault)`` rows, by trying all of them with up to two added turns at each gap."""
    added = ["", "I", "II"]
    found = []
    for gaps in itertools.product(added, repeat=len(rows) + 1):
        if sum(map(len, gaps)) > 3:
            continue
        for edits in itertools.product("DKR", repeat=len(rows)):
            audit = "".join(a + b for a, b in itertools.zip_longest(gaps, edits, fillvalue=""))
            for roles in itertools.product("ua", repeat=audit.count("I") + audit.count("R")):
                new, out, cost, row = iter(roles), "", 0, iter(rows)
                for edit in audit:
                    if edit == "I":
                        out, cost = out + next(new), cost + 5
                        continue
                    role, fault = next(row)
                    if edit == "D":
                        cost += 2
                        continue
                    if fault in ("blank", "duplicate"):
                        break
                    out += role if edit == "K" else next(new)
                    cost += (edit == "R") + 5 * (fault == "truncated")
                else:
                    if re.fullmatch("(s?(ua)+)?", out):
                        found.append((cost, audit))
    return min(found)


def test_repairs_equal_those_of_trying_every_edit():
    pick = random.Random(5)
    faults = {"": c.SOUND, "truncated": c.TRUNCATED, "duplicate": c.DUPLICATE, "blank": c.BLANK}
    for _ in range(120):
        rows = [(pick.choice("suaux"), pick.choice(["", "", "truncated", "blank", "duplicate"])) for _ in range(pick.randrange(5))]
        codes = bytes(faults[f] + (c.ROLES.index(r) if r in c.ROLES else 3) for r, f in rows)
        assert c.cheapest_repair(codes) == brute_force(rows), rows


def test_long_conversations_take_linear_time():
    cost, audit = c.cheapest_repair(bytes([1, 2, 1, 2, 4 + 1, 2]) * 30_000)
    assert len(audit) == 180_000 and cost == 30_000 * 4


def test_faults_plans_and_repaired_texts(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi there. "), (1, 5, "user", "And"),
        (2, None, "user", "Why?"), (2, None, None, None), (2, 3, "user", "So."),
        (3, 1, "assistant", "\t"),
        (None, 0, "user", "A."), (None, 1, "assistant", "B."),
    ]
    turns = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA + ", cost string")
    plans = c.repair_plans(turns)
    found = {r[0]: tuple(r)[1:] for r in plans.collect()}
    assert found == {
        1: (2, 0, 1, 1, 1, 4, "KKDKD"),
        2: (0, 1, 0, 0, 2, 3, "DKR"),
        3: (0, 1, 0, 0, 0, 2, "D"),
        None: (0, 0, 0, 0, 0, 0, "KK"),
    }
    kept = {}
    for r in sorted(c.repaired_turns(turns, plans).where("conv_id is not null").collect(), key=lambda r: (r.conv_id, r.place)):
        kept.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert kept[1] == ["system:Be kind.", "user:Hello?", "assistant:Hi there. "]
    assert kept[2] == ["user:Why?", "assistant:So."]
    digests = {r.conv_id: r.repaired_sha256 for r in c.repair_digests(turns, plans).collect()}
    for conv in (1, 2, 3):
        assert digests[conv] == hashlib.sha256("\n".join(kept.get(conv, [])).encode()).hexdigest()


def test_no_turns_give_no_conversations(spark):
    turns = spark.createDataFrame([], SCHEMA)
    plans = c.repair_plans(turns)
    assert c.repair_digests(turns, plans).count() == 0 and c.repaired_turns(turns, plans).count() == 0
