"""Reports on tickets, people, labels and chats against plain versions, on rows made up for the tests."""

import random
from collections import Counter, defaultdict
from datetime import date
from itertools import combinations

from pyspark.sql import functions as F

from ticketlake.operators import chats, graph, history, people, reports
from ticketlake.operators.merge import changed_rows, untouched_rows, upsert
from ticketlake.schemas import ARRIVAL, TICKET_COLUMNS, TICKET_SCHEMA
from ticketlake.sinks.versioned import scratch_path

DAY = 86_400


def run_rows(spark):
    """Tickets in three statuses over runs that start out of order, and the runs."""
    draw = random.Random(2)
    runs = [(k, "PQ"[k % 2], draw.randrange(40) * DAY // 2) for k in range(12)]
    rows = [
        (run, 0, 0, pos, f"T-{pos}", draw.choice(["Open", "Done", None]), draw.choice(["A", None]))
        for run, _, _ in runs for pos in range(9) if draw.random() < 0.6
    ]
    table = spark.createDataFrame(rows, "run_id long, member_pos int, start_at int, pos int, ticket_id string, ticket_status string, assignee string")
    for field in TICKET_SCHEMA.fields:
        if field.name not in table.columns:
            table = table.withColumn(field.name, F.lit(None).cast(field.dataType))
    started = F.timestamp_seconds("seconds").alias("started_at")
    frame = spark.createDataFrame(runs, "run_id long, project_key string, seconds long").select("run_id", "project_key", started)
    seen = defaultdict(list)
    for run, _, _, _, ticket, status, assignee in rows:
        seen[ticket].append((runs[run][2], run, runs[run][1], status, assignee))
    return table.select(*ARRIVAL, *TICKET_COLUMNS), frame, {t: sorted(s, key=lambda r: r[:2]) for t, s in seen.items()}


def test_states_on_the_due_date(spark):
    rows, runs, seen = run_rows(spark)
    due = [(t, date(1970, 1, 1 + k)) for k, t in enumerate(sorted(seen))] + [("T-x", date(1970, 1, 9)), ("T-y", None)]
    wanted = set()
    for ticket, day in due[:-1]:
        before = [s for s in seen.get(ticket, []) if s[0] // DAY <= (day - date(1970, 1, 1)).days]
        last = before[-1] if before else None
        wanted.add((ticket, day, *((last[1], last[0], last[3], last[4]) if last else (None,) * 4)))
    got = history.due_date_states(spark.createDataFrame(due, "ticket_id string, due_date date"), rows, runs)
    got = got.withColumn("seen_at", F.unix_seconds("seen_at")).collect()
    assert {tuple(r)[:6] for r in got} == wanted and len(got) == len(wanted)


def test_time_in_status(spark):
    rows, runs, seen = run_rows(spark)
    ended, ongoing = defaultdict(list), Counter()
    for states in seen.values():
        begun = [s for k, s in enumerate(states) if not k or states[k - 1][3] != s[3]]
        for stay, after in zip(begun, [*begun[1:], None]):
            if after:
                ended[stay[2], stay[3]].append((after[0] - stay[0]) / DAY)
            else:
                ongoing[stay[2], stay[3]] += 1
    got = {(r["project_key"], r["ticket_status"]): tuple(r)[2:] for r in history.time_in_status(rows, runs).collect()}
    assert got == {
        k: (len(d := ended[k]), sum(d) / len(d) if d else None, max(d, default=None), ongoing[k]) for k in {*ended, *ongoing}
    }


def test_rings_that_share_tickets_are_one(spark):
    draw = random.Random(6)
    links = [(f"n{draw.randrange(40):02}", f"n{draw.randrange(40):02}") for _ in range(48)]
    links += [("a", "b"), ("b", "c"), ("c", "a"), ("c", "d"), ("d", "c"), ("d", "e"), ("e", None), ("s", "s"), ("z", "a"), ("a", "b")]
    nodes = {n for link in links for n in link if n}
    reach = {n: {b for a, b in links if a == n and b} for n in nodes}
    for middle in nodes:
        for n in nodes:
            if middle in reach[n]:
                reach[n] |= reach[middle]
    rings = {n: {m for m in reach[n] if n in reach[m]} for n in nodes if n in reach[n]}
    got = graph.rings(spark.createDataFrame(links, "ticket_id string, target string")).collect()
    assert {tuple(r) for r in got} == {(n, min(ring), len(ring)) for n, ring in rings.items()} and len(got) == len(rings)


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_people_with_nearly_equal_names(spark):
    draw = random.Random(8)
    names = ["".join(draw.choice("abé ") for _ in range(draw.randrange(1, 8))) for _ in range(60)]
    names += ["Zoë  Quist", "zoë quist ", "ZOE QUIST", "Zoe Qist", None, "", "  ", "Al", "Bo", "\u2003Zoe\u00a0Quist"]
    rows = [(f"E{k:02}", name) for k, name in enumerate(names)]
    plain = {i: " ".join((name or "").lower().split()) for i, name in rows}
    wanted = {
        (a, b, x, y, d) for (a, x), (b, y) in combinations(rows, 2)
        if plain[a] and plain[b] and (d := edits(plain[a], plain[b])) <= 2
    }
    got = people.duplicate_people(spark.createDataFrame(rows, "employee_id string, employee_name string")).collect()
    assert {tuple(r) for r in got} == wanted and len(got) == len(wanted)


def test_labels_used_together(spark):
    draw = random.Random(3)
    tickets = [([draw.choice(["a", "A", "b", "é", " b", None]) for _ in range(draw.randrange(5))],) for _ in range(60)] + [(None,)]
    table = spark.createDataFrame(tickets, "labels array<string>")
    counts = Counter(
        labels for (given,) in tickets if given for n in range(2, 6) for labels in combinations(sorted({x for x in given if x}), n)
    )
    for share, least in ((0.0001, 2), (0.1, 6)):
        got = {tuple(r["labels"]): r["tickets"] for r in reports.labels_used_together(table, share).collect()}
        assert got == {labels: n for labels, n in counts.items() if n >= least}
    assert reports.labels_used_together(table.where("false")).collect() == []


def test_names_and_teams_of_tickets(spark):
    empty = {c: None for c in TICKET_COLUMNS}
    tickets = [{**empty, "ticket_id": "1", "creator": "C", "assignee": "A", "reporter": "B"}, {**empty, "ticket_id": "2", "creator": "A"}]
    staff = spark.createDataFrame([("A", "Ada"), ("B", None)], "employee_id string, employee_name string")
    members = spark.createDataFrame([("y", "A"), ("x", "A"), ("x", "A"), ("x", "B"), ("z", "C")], "team string, member string")
    got = people.ticket_report(spark.createDataFrame(tickets, TICKET_SCHEMA), staff, members).orderBy("ticket_id")
    assert [tuple(r) for r in got.select("creator_name", "assignee_name", "reporter_name", "teams").collect()] == [
        (None, "Ada", None, ["x", "y"]), ("Ada", None, None, None)
    ]


def test_chat_turn_repairs(spark):
    draw = random.Random(1)
    roles = ["user", " User\t", "assistant", "system", "bot", None]
    given = {c: [draw.choice(roles) for _ in range(draw.randrange(1, 9))] for c in range(60)}
    wanted = {}
    for chat, said in given.items():
        repaired, merges, new, empty = [], 0, 0, 0
        for role in ((r or "").strip().lower() for r in said):
            if role not in ("user", "assistant") and not (role == "system" and set(repaired) <= {"system"}):
                role, new = "assistant" if repaired[-1:] == ["user"] else "user", new + 1
            merges += repaired[-1:] == [role]
            empty += role == "assistant" and set(repaired) <= {"system"}
            repaired.append(role)
        wanted[chat] = (len(said), merges, new, empty)
    rows = [(c, 3 * t, role, "x") for c, said in given.items() for t, role in enumerate(said)]
    got = chats.chat_turn_repairs(spark.createDataFrame(rows + rows[:9], "conv_id long, turn long, role string, text string"))
    assert {r["conv_id"]: tuple(r)[1:] for r in got.collect()} == wanted


def test_split_upsert_equals_the_joined_one_and_shuffles_no_untouched_ticket(spark):
    empty = {c: None for c in TICKET_COLUMNS}
    store = [{**empty, "ticket_id": f"T{k}", "creator": "A" if k % 2 else None, "ticket_status": "old"} for k in range(30)]
    batch = [{**empty, "ticket_id": f"T{k}", "creator": "B", "ticket_status": None if k % 3 else "new"} for k in range(20, 40)]
    path = scratch_path(spark, "upsert")
    spark.createDataFrame(store, TICKET_SCHEMA).write.parquet(f"{path}/store")
    spark.createDataFrame(batch, TICKET_SCHEMA).withColumn("occurrences", F.lit(1)).write.parquet(f"{path}/batch")
    store, batch = spark.read.parquet(f"{path}/store"), spark.read.parquet(f"{path}/batch")
    split = untouched_rows(store, batch).unionByName(changed_rows(store, batch))
    assert sorted(map(str, split.collect())) == sorted(map(str, upsert(store, batch).collect()))
    plan = split._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_families_and_label_sets_read_the_tickets_once(spark):
    from ticketlake.operators.graph import families

    seen = spark.sparkContext.accumulator(0)

    def count(text):
        seen.add(1)
        return text

    counted = F.udf(count).asNondeterministic()
    links = spark.range(6).select(counted(F.col("id").cast("string")).alias("ticket_id"), F.lit("0").alias("target"))
    assert {r["members"] for r in families(links).collect()} == {6}
    assert seen.value == 6
    tickets = spark.range(6).select(F.array(counted(F.lit("a")), F.lit("b")).alias("labels"))
    assert [(r["labels"], r["tickets"]) for r in reports.labels_used_together(tickets).collect()] == [(["a", "b"], 6)]
    assert seen.value == 12
