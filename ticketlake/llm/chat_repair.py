"""Repair and rendering of chat turns whose roles do not alternate.

A legal conversation has at most one system turn, at its start, and then user and assistant turns in
alternation, from user to assistant.  Each turn of a broken one can be merged into the turn before,
given another role, or preceded by an empty turn.  The cheapest repair is a shortest path through the
automaton of legal turns, found by dynamic programming.

Turns are sorted into partitions that may cut a long conversation.  Each partition first works out
what its part of a cut conversation costs between any two states of the automaton.  These small tables
are chained to fix the states at the cuts, and every partition then repairs its part on its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.sinks.versioned import work_dir

START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = ("", "system", "user", "assistant")
LEGAL = {(START, SYSTEM), (START, USER), (SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}

MERGE_COST, INSERT_COST = 2, 4
#: Putting words into another speaker's mouth costs more than any local repair; naming an unknown one is cheap.
RELABEL_COST, NAME_COST = 7, 1
NEVER = 10**15

REPAIRED = "conv_id long, turn long, role string, repair string, rendered string"


class Step(NamedTuple):
    """One way to take a turn: the state before it, the role it gets, and an empty turn before it."""

    cost: int
    before: int
    role: int
    inserted: int


def _steps() -> list[Step]:
    found = []
    for before in range(4):
        for role in (SYSTEM, USER, ASSISTANT):
            if (before, role) in LEGAL:
                found.append(Step(0, before, role, 0))
            elif before == role:
                found.append(Step(MERGE_COST, before, role, 0))
            for empty in (USER, ASSISTANT):
                if (before, empty) in LEGAL and (empty, role) in LEGAL:
                    found.append(Step(INSERT_COST, before, role, empty))
    return found


STEPS = _steps()


def _relabel_cost(given: str | None, role: int) -> int:
    known = (given or "").strip().lower()
    if known == ROLES[role]:
        return 0
    return RELABEL_COST if known in ROLES[1:] else NAME_COST


def _advance(costs: list[int], given: str | None) -> tuple[list[int], list[Step | None]]:
    """The lowest cost of each state after one more turn, and the step that leads there."""
    after, taken = [NEVER] * 4, [None] * 4
    for step in STEPS:
        cost = costs[step.before] + step.cost + _relabel_cost(given, step.role)
        if cost < after[step.role]:
            after[step.role], taken[step.role] = cost, step
    return after, taken


def _from(state: int) -> list[int]:
    return [0 if s == state else NEVER for s in range(4)]


#: What it costs to end in each state: only an assistant turn ends a conversation.
END_COSTS = [NEVER, 2 * INSERT_COST, INSERT_COST, 0]


def cheapest_steps(roles: list[str | None], start: int = START, end: int | None = None) -> list[Step]:
    """The steps of the cheapest repair of turns with these roles, from state `start` to state `end`,
    or to the end of the conversation."""
    costs, history = _from(start), []
    for role in roles:
        costs, taken = _advance(costs, role)
        history.append(taken)
    state = end if end is not None else min(range(4), key=lambda s: costs[s] + END_COSTS[s])
    path = []
    for taken in reversed(history):
        path.append(taken[state])
        state = taken[state].before
    return path[::-1]


def fix_cuts(parts: list[tuple[int, list[list[int]]]]) -> dict[int, tuple[int, int | None]]:
    """The states at which each part of a cut conversation starts and ends.

    `parts` has, in order, the partition and its cost between any two states; the last part ends
    the conversation, so its end is left open (None)."""
    costs, origins = _from(START), []
    for _, table in parts:
        ways = [[costs[a] + table[a][b] for a in range(4)] for b in range(4)]
        origins.append([w.index(min(w)) for w in ways])
        costs = [min(w) for w in ways]
    state = min(range(4), key=lambda s: costs[s] + END_COSTS[s])
    fixed: dict[int, tuple[int, int | None]] = {}
    for k in range(len(parts) - 1, -1, -1):
        before = origins[k][state]
        fixed[parts[k][0]] = (before, None if k == len(parts) - 1 else state)
        state = before
    return fixed


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int | None, list[dict]]]:
    """The turns of each conversation, or of its part in one of the stored partitions."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for (part, conversation), turns in groupby(rows, key=lambda r: (r["part"], r["conv_id"])):
        yield part, conversation, list(turns)


def _open(role: int) -> str:
    return f"<|im_start|>{ROLES[role]}\n"


CLOSE = "<|im_end|>\n"


def render(turns: list[dict], steps: list[Step], last: bool) -> Iterator[dict]:
    """Each turn as it stands in the repaired chat; together, in order, they are the whole chat.

    Marks of the format inside a text are broken up, so that no text can start or end a turn."""
    for k, (turn, step) in enumerate(zip(turns, steps, strict=True)):
        text = (turn["text"] or "").replace("<|", "< |")
        merged = step.before == step.role and not step.inserted
        repairs = [n for n, done in (
            ("merge", merged), ("insert", step.inserted), ("relabel", _relabel_cost(turn["role"], step.role)),
        ) if done]
        if merged:
            text = "\n\n" + text
        else:
            empty = _open(step.inserted) + CLOSE if step.inserted else ""
            text = (CLOSE if step.before != START else "") + empty + _open(step.role) + text
        if last and k == len(turns) - 1:
            missing = {SYSTEM: (USER, ASSISTANT), USER: (ASSISTANT,), ASSISTANT: ()}[step.role]
            text += CLOSE + "".join(_open(role) + CLOSE for role in missing)
            repairs += ["complete"] * bool(missing)
        yield {
            "conv_id": turn["conv_id"], "turn": turn["turn"], "role": ROLES[step.role],
            "repair": "+".join(repairs) or "none", "rendered": text,
        }


def repair_chats(turns: DataFrame) -> DataFrame:
    """Each turn of `turns` (conv_id, turn, role, text) as conv_id, turn, role, repair and rendered.

    role is the repaired role, repair names what was done (none, merge, insert, relabel, complete),
    and the rendered texts of a conversation, in order, form its chat.  Turns are ordered by turn,
    then role and text; null comes first, and repeated rows are turns of their own.  Roles are read
    without regard to case and surrounding white space.  Null texts are empty.  Rows without a
    conv_id form one conversation.  Of several equally cheap repairs any may be chosen."""
    spark = turns.sparkSession
    work_dir(spark)
    order = ["conv_id", "turn", "role", "text"]
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text")
    # A checkpoint keeps the cuts: sampling again could place them elsewhere.  Each row carries the number
    # of its partition, since later tasks may read several partitions, or others before them.
    sorted_ = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered = sorted_.withColumn("part", F.spark_partition_id()).checkpoint()

    def cost_tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The first and the last conversation of each partition, which may go on in others."""
        ends: list[tuple] = []
        for part, conversation, turns in _conversations(batches):
            table = []
            for state in range(4):
                costs = _from(state)
                for turn in turns:
                    costs, _ = _advance(costs, turn["role"])
                table += costs
            if [end[0] for end in ends[-2:]] == [part, part]:
                ends.pop()
            ends.append((part, conversation, table))
        if ends:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*ends)], ["part", "conv_id", "costs"])

    narrow = ordered.select("part", "conv_id", "role")
    ends = narrow.mapInArrow(cost_tables, "part long, conv_id long, costs array<long>").collect()
    cuts: dict[int | None, dict[int, tuple[int, int | None]]] = {}
    for conversation, parts in groupby(sorted(ends, key=lambda r: r["part"]), key=lambda r: r["conv_id"]):
        tables = [(r["part"], [r["costs"][4 * a:4 * a + 4] for a in range(4)]) for r in parts]
        if len(tables) > 1:
            cuts[conversation] = fix_cuts(tables)
    shared = spark.sparkContext.broadcast(cuts)

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([
            ("conv_id", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("repair", pa.string()),
            ("rendered", pa.string()),
        ])
        ready: list[dict] = []
        for part, conversation, turns in _conversations(batches):
            start, end = shared.value.get(conversation, {}).get(part, (START, None))
            steps = cheapest_steps([t["role"] for t in turns], start, end)
            ready += render(turns, steps, last=end is None)
            if len(ready) >= 1_000:
                yield pa.RecordBatch.from_pylist(ready, schema)
                ready = []
        if ready:
            yield pa.RecordBatch.from_pylist(ready, schema)

    return ordered.mapInArrow(repair, REPAIRED)
