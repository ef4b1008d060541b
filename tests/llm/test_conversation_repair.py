"""Structure repair of chats.  All turns are made up for the test."""

import random
from itertools import groupby, product

from ticketlake.llm import conversation_repair as repair

TURNS = "conv_id long, turn long, role string, text string"


def code(turn):
    return chr(ord("A") + repair.FAULTS.index(turn[0]) * 4 + repair.INITIALS.index(turn[1]))


def brute_force(turns):
    """The cheapest of all ways to keep, delete and relabel turns, with the empty turns that each needs."""
    found = []
    for kinds in product("DKR", repeat=len(turns)):
        if any(k != "D" and fault in ("blank", "duplicate") for k, (fault, _) in zip(kinds, turns)):
            continue
        for roles in product("ua", repeat=kinds.count("R")):
            new, cost, audit, last = iter(roles), 0, "", ""
            for kind, (fault, role) in zip(kinds, turns):
                if kind == "D":
                    cost, audit = cost + 2, audit + "D"
                    continue
                role = next(new) if kind == "R" else role
                cost += (kind == "R") + 5 * (fault == "truncated")
                while last + role not in ("s", "u", "su", "ua", "au") and role in ("u", "a"):
                    last = "a" if last == "u" else "u"
                    cost, audit = cost + 5, audit + "I"
                if not role or last + role not in ("s", "u", "su", "ua", "au"):
                    break
                audit, last = audit + kind, role
            else:
                missing = {"": 0, "a": 0, "u": 1, "s": 2}[last]
                found.append((cost + 5 * missing, audit + "I" * missing))
    return min(found)


def test_search_finds_the_cheapest_edits_also_when_cut():
    draw = random.Random(5)
    for _ in range(400):
        turns = [
            (draw.choices(repair.FAULTS, [6, 1, 1, 2])[0], draw.choice(["s", "u", "u", "a", "a", ""]))
            for _ in range(draw.randint(0, 5))
        ]
        codes = "".join(map(code, turns))
        whole = repair.search(codes, repair.START, True).values()
        wanted = brute_force(turns)
        assert min((r.cost, r.audit) for r in whole) == wanted
        for cut in range(1, len(turns)):
            parts = [
                [(repair.START, end, r) for end, r in repair.search(codes[:cut], repair.START, False).items()],
                [(s, end, r) for s in range(4) for end, r in repair.search(codes[cut:], s, True).items()],
            ]
            chosen = repair.chain(parts)
            assert (sum(r.cost for r in chosen), "".join(r.audit for r in chosen)) == wanted


def test_long_chats_are_cut_and_repaired_as_one(spark, monkeypatch):
    turns = [(7, k, "user" if k % 9 == 4 else ("user", "assistant")[k % 2], f"Turn {k}.") for k in range(300)]
    whole, _ = repair.repair_conversations(spark.createDataFrame(turns, TURNS))
    monkeypatch.setattr(repair, "TURNS_PER_PART", 16)
    cut, repaired = repair.repair_conversations(spark.createDataFrame(turns, TURNS))
    assert cut.collect() == whole.collect()
    roles = [r["role"] for r in repaired.orderBy("place", "nth").collect()]
    assert roles == ["user", "assistant"] * (len(roles) // 2)


def test_odd_rows(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello."), (1, 1, "user", "Hello."), (1, 2, "assistant", "Yes?"),
        (2, None, None, None), (2, 5, "user", " \t"), (None, 1, "robot", "Who am I?"), (3, 0, "user", "x" * 200_000 + "."),
    ]
    turns = spark.createDataFrame([(*r, "more") for r in rows], TURNS + ", place string")
    chats, repaired = repair.repair_conversations(turns)
    found = {r["conv_id"]: r[1:] for r in chats.collect()}
    assert found == {
        1: (0, 1, 0, 1, 2, "KKDK"), 2: (2, 0, 0, 1, 4, "DD"), None: (0, 0, 0, 0, 2, "D"), 3: (0, 0, 0, 0, 2, "D"),
    }
    lines = [(r["conv_id"], r["role"], r["text"]) for r in repaired.orderBy("conv_id", "place", "nth").collect()]
    assert [chat for chat, _ in groupby(lines, key=lambda r: r[0])] == [1]
    assert [line[1:] for line in lines] == [("system", "Be kind."), ("user", "Hello."), ("assistant", "Yes?")]


def test_empty_table(spark):
    chats, repaired = repair.repair_conversations(spark.createDataFrame([], TURNS))
    assert chats.count() == 0 and repair.chat_digests(repaired).count() == 0
