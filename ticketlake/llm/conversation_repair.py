"""Repair of the structure of chats: faulty turns go, and the roles of the rest alternate.

A repaired chat is empty, or has at most one system turn and then pairs of a user and an assistant
turn.  Turns may be kept (K), deleted (D) or given another role (R), and empty turns inserted (I), each
at a cost.  The cheapest edits are found by a depth-first branch-and-bound search: lower bounds on the
cost of the remaining turns cut off hopeless branches, and a table per node cuts off prefixes that a
cheaper or alphabetically earlier one has reached before.

Long chats are cut into parts.  The search of a part answers for each state in which it may start and
end, and the answers are then chained, so that no task searches a whole chat of any length.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlake.sinks.versioned import scratch_path

SPACE = " \t\n\v\f\r"

START, SYSTEM, USER, ASSISTANT = range(4)
#: The states from which a turn with this initial may follow.
FOLLOWS = {"s": (START,), "u": (START, SYSTEM, ASSISTANT), "a": (USER,)}
STATE_OF = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
#: The role, other than system, that may follow a state.
EXPECTED = ("u", "u", "a", "u")

RELABEL_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5
#: In whatever state a part ends, the turns after it can be joined to it for this much more.
JOINING_COST = 2 * INSERT_COST
#: Turns of one chat that are searched together.
TURNS_PER_PART = 1_024

FAULTS = ("", "blank", "duplicate", "truncated")
INITIALS = ("s", "u", "a", "")


class Repair(NamedTuple):
    """Edits in order, the initials of the roles they give ('-' where a turn is deleted), their cost."""

    cost: int
    audit: str
    roles: str


def _code(fault: Column, initial: Column) -> Column:
    """Fault and initial of a turn as one letter."""
    place = F.array_position(F.array(*map(F.lit, FAULTS)), fault) * 4 + F.array_position(
        F.array(*map(F.lit, INITIALS)), initial
    )
    return F.char(place + F.lit(ord("A") - 5))


def _read(code: str) -> tuple[str, str]:
    fault, initial = divmod(ord(code) - ord("A"), 4)
    return FAULTS[fault], INITIALS[initial]


def _edits(turn: tuple[str, str], state: int) -> Iterator[tuple[str, int, int, str]]:
    """Ways to take a turn in `state`, in the order of their letters: letter, cost, next state, role."""
    fault, initial = turn
    yield "D", DELETE_COST, state, "-"
    if fault in ("blank", "duplicate"):
        return
    cost = TRUNCATED_COST if fault else 0
    if state in FOLLOWS.get(initial, ()):
        yield "K", cost, STATE_OF[initial], initial
    role = EXPECTED[state]
    yield "R", cost + RELABEL_COST, STATE_OF[role], role


def lower_bounds(turns: list[tuple[str, str]]) -> list[list[int]]:
    """What the turns from each one on cost at least, by the state before; where they end is left open."""
    bounds = [[0] * 4]
    for turn in reversed(turns):
        after = bounds[-1]
        direct = [min(cost + after[end] for _, cost, end, _ in _edits(turn, state)) for state in range(4)]
        bounds.append([min(direct[s], INSERT_COST + direct[STATE_OF[EXPECTED[s]]]) for s in range(4)])
    return bounds[::-1]


@lru_cache(maxsize=20_000)
def search(codes: str, start: int, last: bool) -> dict[int, Repair]:
    """The cheapest repair of turns from state `start` to each state where they may end.

    Equally cheap ones rank by their edits.  The `last` turns of a chat must end it."""
    turns = [_read(c) for c in codes]
    bounds = lower_bounds(turns)
    limit = bounds[0][start] + JOINING_COST
    reached: dict[tuple[int, int], int] = {}
    found: dict[int, tuple] = {}
    # Edits are tried in the order of their letters, so of equally cheap ways to a node the first is the best.
    stack = [(0, start, 0, None)]
    while stack:
        done, state, cost, path = stack.pop()
        if cost + bounds[done][state] > limit or cost >= reached.get((done, state), limit + 1):
            continue
        reached[done, state] = cost
        if done == len(turns):
            if not last:
                found[state] = cost, path
                continue
            if state in (START, ASSISTANT):
                found = {state: (cost, path)}
                limit = cost - 1
                continue
        # Turns inserted at the end of a part belong to the next one.
        role = EXPECTED[state]
        ways = [("I", INSERT_COST, STATE_OF[role], role, done)]
        if done < len(turns):
            ways += [(*edit, done + 1) for edit in _edits(turns[done], state)]
        for letter, more, end, role, next_ in sorted(ways, reverse=True):
            stack.append((next_, end, cost + more, (path, letter, role)))
    return {state: _spell(*way) for state, way in found.items()}


def _spell(cost: int, path: tuple | None) -> Repair:
    edits = []
    while path:
        path, letter, role = path
        edits.append((letter, role))
    edits.reverse()
    return Repair(cost, "".join(e for e, _ in edits), "".join(r for _, r in edits))


def chain(parts: list[list[tuple[int, int, Repair]]]) -> list[Repair]:
    """The repair of each part that together are the cheapest, of equally cheap ones the first by edits.

    Each part lists its repairs as the state before, the state after, and the repair."""
    best: dict[int, tuple[int, str, tuple]] = {START: (0, "", ())}
    for part in parts:
        after: dict[int, tuple[int, str, tuple]] = {}
        for start, end, repair in part:
            if start in best:
                cost, audit, taken = best[start]
                way = cost + repair.cost, audit + repair.audit, (taken, repair)
                if end not in after or way[:2] < after[end][:2]:
                    after[end] = way
        best = after
    taken = min(best.values(), key=lambda way: way[:2])[2]
    chosen = []
    while taken:
        taken, repair = taken
        chosen.append(repair)
    return chosen[::-1]


def order_turns(turns: DataFrame) -> DataFrame:
    """`turns` with `place`, a number that rises through each chat; written, so that it stays as it is.

    Turns are ordered by turn, null first, then role and text.  Ordered by range, one chat may spread
    over many tasks, even where all its rows are equal."""
    path = scratch_path(turns.sparkSession, "ordered-turns")
    keyed = turns.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", F.lit(" ")).alias("role"),
        F.coalesce("text", F.lit(" ")).alias("text"),
    ).withColumn("digest", F.unhex(F.md5("text"))).withColumn("copy", F.monotonically_increasing_id())
    order = ["conv_id", "turn", "role", F.left("text", F.lit(100)), "digest", "copy"]
    placed = keyed.repartitionByRange(*order).sortWithinPartitions(*order).drop("copy")
    placed.withColumn("place", F.monotonically_increasing_id()).write.parquet(path)
    return turns.sparkSession.read.parquet(path)


def _coded(ordered: DataFrame) -> DataFrame:
    """place, conv_id and code of each turn; its first fault counts."""
    filled, initial = F.rtrim("text", F.lit(SPACE)), F.left("role", F.lit(1))
    ended = F.right(filled, F.lit(1)).isin(".", "!", "?")
    first = ordered.groupBy("conv_id", "role", "digest").agg(F.min("place").alias("place"))
    turns = ordered.select(
        "place", "conv_id", F.when(initial.isin(*INITIALS[:3]), initial).otherwise("").alias("initial"),
        F.when(filled == "", "blank").when(~ended, "truncated").otherwise("").alias("own"),
    ).join(first.select("place", F.lit(True).alias("first")), "place", "left")
    fault = F.when((F.col("own") != "blank") & F.col("first").isNull(), "duplicate").otherwise(F.col("own"))
    return turns.select("place", "conv_id", _code(fault, F.col("initial")).alias("code"))


WAYS = "array<struct<start int, end int, cost long, audit string, roles string>>"
CHAT = (
    "blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
    "parts array<struct<first long, steps array<string>>>"
)
WAY = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("cost", pa.int64()), ("audit", pa.string()),
                 ("roles", pa.string())])
FOUND = pa.struct([
    *((name, pa.int64()) for name in ("blank", "duplicate", "truncated", "illegal", "cost")), ("audit", pa.string()),
    ("parts", pa.list_(pa.struct([("first", pa.int64()), ("steps", pa.list_(pa.string()))]))),
])


def _search_parts(codes: pa.Array, opens: pa.Array, closes: pa.Array) -> pa.Array:
    found = []
    for part, first, last in zip(codes.to_pylist(), opens.to_pylist(), closes.to_pylist()):
        found.append([
            {"start": start, "end": end, **repair._asdict()}
            for start in ((START,) if first else range(4)) for end, repair in search(part, start, last).items()
        ])
    return pa.array(found, pa.list_(WAY))


def _steps(repair: Repair) -> list[str]:
    """The edits of each turn with their roles, such as 'IuKa'; turns inserted at the end go with the last."""
    spans = (m.span() for m in re.finditer("I*[DKR](?:I+$)?", repair.audit))
    return ["".join(e + r for e, r in zip(repair.audit[a:b], repair.roles[a:b])) for a, b in spans]


def _chain_parts(chats: pa.Array) -> pa.Array:
    found = []
    for parts in chats.to_pylist():
        ways = [[(w["start"], w["end"], Repair(w["cost"], w["audit"], w["roles"])) for w in p["ways"]] for p in parts]
        turns = [_read(c) for p in parts for c in p["codes"]]
        faults, initials = Counter(fault for fault, _ in turns), [i for _, i in turns]
        chosen = chain(ways)
        found.append({
            **{name: faults[name] for name in FAULTS[1:]},
            "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
            "cost": sum(r.cost for r in chosen), "audit": "".join(r.audit for r in chosen),
            "parts": [{"first": p["first"], "steps": _steps(r)} for p, r in zip(parts, chosen)],
        })
    return pa.array(found, FOUND)


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Chats and repaired turns of `turns` (conv_id, turn, role, text).

    The first table has conv_id, the number of blank, duplicate and truncated turns and of neighbouring
    roles that may not follow each other (illegal), and the cost and letters (audit) of the edits.  The
    second has conv_id, place, nth, role and text, which (place, nth) puts in order.

    A turn is blank without visible characters, else a duplicate if role and text came before, else
    truncated if it does not end in '.', '!' or '?'.  Blank and duplicate turns must go.  A role counts by
    its first letter; null roles and texts count as one space.  Turns with equal numbers are ordered by role
    and text, those without a number come first, and rows without a conv_id form one chat.  Further columns are
    ignored.  An empty table gives empty tables."""
    spark = turns.sparkSession
    ordered = order_turns(turns)
    part = F.floor(F.col("place") / TURNS_PER_PART).alias("part")
    letters = F.transform(F.array_sort(F.collect_list(F.struct("place", "code"))), lambda t: t["code"])
    parts = _coded(ordered).groupBy("conv_id", part).agg(
        F.min("place").alias("first"), F.array_join(letters, "").alias("codes")
    )
    chat = Window.partitionBy("conv_id").orderBy("part")
    searched = parts.select(
        "conv_id", "first", "codes", F.lag("part").over(chat).isNull().alias("opens"),
        F.lead("part").over(chat).isNull().alias("closes"),
    ).withColumn("ways", F.arrow_udf(_search_parts, WAYS)("codes", "opens", "closes"))
    path = scratch_path(spark, "repaired-chats")
    whole = F.array_sort(F.collect_list(F.struct("first", "codes", "ways"))).alias("parts")
    searched.groupBy("conv_id").agg(whole).select("conv_id", F.arrow_udf(_chain_parts, CHAT)("parts").alias("found")).write.parquet(path)
    chats = spark.read.parquet(path).select("conv_id", "found.*")

    steps = chats.select(F.explode("parts").alias("part")).select(
        F.posexplode("part.steps").alias("pos", "step"), F.col("part.first").alias("first")
    )
    edits = steps.select(
        (F.col("first") + F.col("pos")).alias("place"),
        F.posexplode(F.regexp_extract_all("step", F.lit("(..)"))).alias("nth", "edit"),
    ).where("edit NOT LIKE 'D%'")
    given = F.when(F.endswith("edit", F.lit("u")), "user").otherwise("assistant")
    repaired = ordered.join(edits, "place").select(
        "conv_id", "place", "nth", F.when(F.startswith("edit", F.lit("K")), F.col("role")).otherwise(given).alias("role"),
        F.when(F.startswith("edit", F.lit("I")), "").otherwise(F.col("text")).alias("text"),
    )
    return chats.drop("parts"), repaired


def chat_digests(turns: DataFrame) -> DataFrame:
    """conv_id and sha256 of the lines `role:text` of each chat of `repair_conversations`.

    A digest needs all text of a chat in order, so one task reads it, a batch at a time."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, done = None, None, []
        for batch in batches:
            for chat, line in zip(batch.column("conv_id").to_pylist(), batch.column("line").to_pylist()):
                if state is None or chat != current:
                    if state:
                        done.append((current, state.hexdigest()))
                    current, state = chat, hashlib.sha256(line.encode())
                else:
                    state.update(b"\n" + line.encode())
            yield _table(done)
            done = []
        if state:
            yield _table([(current, state.hexdigest())])

    def _table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.string())],
            ["conv_id", "sha256"],
        )

    lines = turns.select("conv_id", "place", "nth", F.concat("role", F.lit(":"), "text").alias("line"))
    sorted_ = lines.repartition("conv_id").sortWithinPartitions("conv_id", "place", "nth")
    return sorted_.select("conv_id", "line").mapInArrow(digest, "conv_id long, sha256 string")
