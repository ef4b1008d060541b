"""What single jobs return, against plain-Python versions over the row-by-row model of the sync."""

import datetime as dt
import json
from collections import Counter, defaultdict
from types import SimpleNamespace

import pytest

from brute_force import COLUMNS, KEPT, PEOPLE, apply_in_order, elements, employee_table, people, ticket_row
from conftest import data_dir
from test_sync_model import load, norm, store_dict
from ticketlake.operators import history
from ticketlake.plans import jobs

PLACE = ["run_id", "member_pos", "start_at", "pos"]
OTHERS = [c for c in COLUMNS if c != "ticket_id" and c not in KEPT]


@pytest.fixture(scope="module")
def world(spark):
    root, pages, runs, store, employees = load(spark, "odd")
    employees = employees.astype(object).where(employees.notna(), None)
    found = elements(pages, runs)
    field = dict(zip(runs["run_id"], runs["problem_field"]))
    accepted = [e for e in found if e["reject_reason"] is None]
    rows = [{k: norm(v) for k, v in ticket_row(e, field[e["run_id"]]).items()} for e in accepted]
    named = people(pages, runs)
    stored = store_dict(store)
    return SimpleNamespace(
        root=root, runs=runs.to_dict("records"), elements=found, accepted=accepted, rows=rows, people=named, field=field,
        stored=stored, table=apply_in_order(stored, rows), employees=dict(zip(employees["employee_id"], employees["employee_name"])),
        synced_employees=employee_table(employees, named),
        members=[r.asDict() for r in spark.read.parquet(f"{root}/team_members.parquet").collect()],
    )


def plain(v):
    if hasattr(v, "asDict"):
        return tuple(plain(x) for x in v)
    return tuple(plain(x) for x in v) if isinstance(v, (list, tuple)) else v


def result(df, columns=None):
    return Counter(plain(r) for r in df.select(*(columns or df.columns)).collect())


def place(e):
    return tuple(e[c] for c in PLACE)


def full(rows):
    return Counter(tuple(r[c] for c in [*PLACE, *COLUMNS]) for r in rows)


def leaves(v, *names):
    return None if v is None else tuple(v.get(n) for n in names)


def test_issues_keep_everything_sent(spark, world):
    got = jobs.unnest_search_pages(spark, world.root).collect()
    assert len(got) == len(world.elements)
    assert {place(r): (r.issue_key, json.loads(r.issue)) for r in got} == {
        place(e): (e["issue_key"], e["e"]) for e in world.elements
    }


def test_requested_fields(spark, world):
    want = Counter()
    for e in world.accepted:
        f = e["e"]["fields"]
        links = tuple((leaves(x.get("type"), "outward"), leaves(x.get("outwardIssue"), "key")) if x else None for x in f["issuelinks"])
        want[(
            *place(e), e["e"]["key"], leaves(f["issuetype"], "name"), leaves(f["status"], "name"),
            *(leaves(f[p], "name", "displayName") for p in PEOPLE), tuple(f["labels"]),
            *(f.get(d) for d in ("created", "due", "updated", "resolutiondate")), leaves(f["project"], "key", "name"),
            leaves(f.get("resolution"), "name"), links, leaves(f.get(world.field[e["run_id"]]), "value"),
        )] += 1
    assert result(jobs.select_requested_fields(spark, world.root)) == want


def test_flat_issues(spark, world):
    want = Counter()
    for e, r in zip(world.accepted, world.rows):
        f = e["e"]["fields"]
        pairs = {p: leaves(f[p], "name", "displayName") for p in PEOPLE} | {"project": leaves(f["project"], "key", "name")}
        want[(*place(e), *({**r, **pairs}[c] for c in COLUMNS))] += 1
    assert result(jobs.flatten_issues(spark, world.root), [*PLACE, *COLUMNS]) == want


def test_people(spark, world):
    pairs = Counter((i, n) for _, _, i, n in world.people)
    got = jobs.unpivot_ticket_people(spark, world.root)
    assert result(got, ["run_id", "role", "employee_id", "employee_name"]) == Counter(world.people)
    assert result(jobs.distinct_employee_pairs(spark, world.root)) == Counter(set(pairs))
    runs = defaultdict(list)
    for run, _, i, n in world.people:
        runs[i, n].append(run)
    columns = ["employee_id", "employee_name", "first_run_id", "last_run_id", "occurrences"]
    assert result(jobs.employee_name_history(spark, world.root), columns) == Counter(
        (*pair, min(r), max(r), len(r)) for pair, r in runs.items()
    )
    conflicts = {p: r for p, r in runs.items() if p[0] in world.employees and p[1] != world.employees[p[0]]}
    columns = ["employee_id", "stored_name", "incoming_name", "occurrences", "last_run_id"]
    assert result(jobs.employee_name_conflicts(spark, world.root), columns) == Counter(
        (i, world.employees[i], n, len(r), max(r)) for (i, n), r in conflicts.items()
    )
    names = defaultdict(set)
    for i, n in pairs:
        if i is not None and i not in world.employees:
            names[i].add(n)
    assert result(jobs.new_employees(spark, world.root), ["employee_id", "employee_name", "names"]) == Counter(
        (i, world.synced_employees[i], len(n)) for i, n in names.items()
    )


def test_the_name_a_new_employee_gets(spark):
    # Made-up people: A is stored, B comes with three names, C with one.
    store = spark.createDataFrame([("A", "x")], "employee_id string, employee_name string")
    rows = [("A", "y"), ("A", "z"), ("B", "Zoe"), ("B", "Ann"), ("B", "Ann"), ("B", None), ("C", "c")]
    incoming = spark.createDataFrame(rows, store.schema)
    got = history.new_employee_name_choices(store, incoming)
    assert result(got, ["employee_id", "incoming_name", "chosen", "occurrences"]) == Counter(
        [("B", "Ann", True, 2), ("B", "Zoe", False, 1), ("B", None, False, 1)]
    )


def test_searches(spark, world):
    since = dt.date(2021, 1, 1)
    assert result(jobs.filter_created_since(spark, world.root)) == full(r for r in world.rows if r["created_date"] >= since)
    team = min(m["team"] for m in world.members)
    ids = {m["member"] for m in world.members if m["team"] == team}
    ours = [r for r in world.rows if r["reporter"] in ids or r["assignee"] in ids]
    assert result(jobs.filter_member(spark, world.root)) == full(ours)
    found = apply_in_order({}, [r for r in ours if r["created_date"] >= since])
    assert result(jobs.team_ticket_search(spark, world.root), COLUMNS) == Counter(
        tuple(r[c] for c in COLUMNS) for r in found.values()
    )
    matching = [r for r in world.rows if r["ticket_status"] not in (None, "Done") and r["created_date"] >= since and r["labels"]]
    assert result(jobs.filter_search_predicate(spark, world.root)) == full(matching)
    want = Counter()
    for t in apply_in_order({}, world.rows).values():
        for m in world.members:
            roles = [p for p in ("reporter", "assignee") if t[p] == m["member"]]
            if roles:
                want[m["team"], m["member_pos"], m["member"], t["ticket_id"], "both" if len(roles) == 2 else roles[0]] += 1
    got = jobs.member_ticket_fanout(spark, world.root)
    assert result(got, ["team", "member_pos", "member", "ticket_id", "role"]) == want


def test_upsert_reports(spark, world):
    batch = Counter(r["ticket_id"] for r in world.rows)
    outcomes, changes = Counter(), Counter()
    for t, row in world.table.items():
        old = world.stored.get(t)
        outcome = "inserted" if old is None else "updated" if t in batch else "untouched"
        outcomes[t, outcome, old is None or old != {c: row[c] for c in COLUMNS}, batch[t]] += 1
        for c in OTHERS if outcome == "updated" else []:
            if old[c] != row[c]:
                changes[t, c, text(old[c]), text(row[c])] += 1
    assert result(jobs.upsert_outcomes(spark, world.root), ["ticket_id", "outcome", "changed", "batch_rows"]) == outcomes
    assert result(jobs.upsert_column_changes(spark, world.root), ["ticket_id", "column", "old_value", "new_value"]) == changes
    kept = Counter(
        (r["ticket_id"], c, text(world.stored[r["ticket_id"]][c]), text(r[c]))
        for r in world.rows if r["ticket_id"] in world.stored for c in KEPT if r[c] != world.stored[r["ticket_id"]][c]
    )
    assert result(jobs.kept_column_conflicts(spark, world.root)) == Counter((*k, n) for k, n in kept.items())


def text(v):
    if isinstance(v, tuple):
        return json.dumps(v, ensure_ascii=False, separators=(",", ":"))
    return None if v is None else str(v)


def test_runs_and_batches(spark, world):
    latest = {r["project_key"]: r["run_id"] for r in sorted(world.runs, key=lambda r: r["run_id"])}
    want = Counter()
    columns = ["ticket_id", "ticket_status", "assignee", "reporter", "resolution", "updated_date"]
    for project, run in latest.items():
        for t in apply_in_order({}, [r for r in world.rows if r["run_id"] == run]).values():
            want[(project, run, *(t[c] for c in columns))] += 1
    assert result(jobs.latest_run_snapshot(spark, world.root), ["project_key", "run_id", *columns]) == want
    by_ticket = defaultdict(list)
    for r in world.rows:
        by_ticket[r["ticket_id"]].append(r)
    got = jobs.batch_duplicate_tickets(spark, world.root)
    assert result(got, ["ticket_id", "rows", "runs", "searches", "disagree", "kept_disagree"]) == Counter(
        (t, len(r), len({x["run_id"] for x in r}), len({(x["run_id"], x["member_pos"]) for x in r}),
         len({tuple(x[c] for c in OTHERS) for x in r}) > 1, len({tuple(x[c] for c in KEPT) for x in r}) > 1)
        for t, r in by_ticket.items() if len(r) > 1
    )
    projects = defaultdict(list)
    for e in world.accepted:
        projects[leaves(e["e"]["fields"]["project"], "key", "name")].append((e["run_id"], e["issue_key"]))
    got = jobs.project_names(spark, world.root)
    assert result(got, ["project_key", "project_name", "first_run_id", "last_run_id", "tickets"]) == Counter(
        (*p, min(x)[0], max(x)[0], len({k for _, k in x})) for p, x in projects.items()
    )


def test_spelling_variants(spark, world):
    labels, links, keys = Counter(), Counter(), defaultdict(set)
    for e in world.accepted:
        labels.update(x for x in e["e"]["fields"]["labels"] if x is not None)
        for link in e["e"]["fields"]["issuelinks"]:
            outward = ((link or {}).get("type") or {}).get("outward")
            if outward and link.get("outwardIssue") and outward.strip().lower() == "is bug of":
                links[outward] += 1
                keys[outward].add(e["issue_key"])
    forms = defaultdict(set)
    for x in labels:
        forms[x.strip().lower()].add(x)
    assert result(jobs.label_variants(spark, world.root), ["normalized", "label", "occurrences"]) == Counter(
        (n, x, labels[x]) for n, same in forms.items() if len(same) > 1 for x in same
    )
    assert result(jobs.link_type_variants(spark, world.root), ["outward", "exact", "links", "tickets"]) == Counter(
        (x, x == "is bug of", n, len(keys[x])) for x, n in links.items()
    )


def test_dates_in_utc(spark, world):
    want = Counter()
    for e in world.accepted:
        for field in ("created", "updated", "resolutiondate"):
            sent = e["e"]["fields"].get(field)
            if sent and len(sent) == 28:
                there = dt.datetime.strptime(sent, "%Y-%m-%dT%H:%M:%S.%f%z")
                utc = there.astimezone(dt.timezone.utc).date()
                if utc != there.date():
                    want[(*place(e), e["issue_key"], field, there.date(), utc)] += 1
    assert want
    got = jobs.utc_shifted_dates(spark, world.root)
    assert result(got, [*PLACE, "ticket_id", "field", "text_date", "utc_date"]) == want


def test_reports_on_the_synced_table(spark, world):
    tickets = world.table.values()
    days = defaultdict(list)
    for t in tickets:
        if t["resolved_date"]:
            days[t["project"]].append((t["resolved_date"] - t["created_date"]).days)
    got = {r.project: r for r in jobs.resolution_days_by_project(spark, world.root).collect()}
    assert {p: (r.resolved, r.min_days, r.max_days) for p, r in got.items()} == {p: (len(d), min(d), max(d)) for p, d in days.items()}
    assert {p: r.mean_days for p, r in got.items()} == pytest.approx({p: sum(d) / len(d) for p, d in days.items()})
    types = defaultdict(list)
    for t in tickets:
        types[t["project"], t["problem_type"]].append(t["resolution"] == "Unresolved")
    got = jobs.problem_type_by_project(spark, world.root)
    assert result(got, ["project", "problem_type", "tickets", "unresolved"]) == Counter((*k, len(v), sum(v)) for k, v in types.items())
    day = dt.date(2026, 6, 1)
    late = [t for t in tickets if t["resolution"] == "Unresolved" and t["due_date"] and t["due_date"] < day]
    got = jobs.overdue_unresolved(spark, world.root, as_of=str(day))
    assert result(got, ["ticket_id", "days_overdue"]) == Counter((t["ticket_id"], (day - t["due_date"]).days) for t in late)
    got = jobs.orphan_people_refs(spark, world.root)
    assert result(got, ["ticket_id", "role", "employee_id"]) == Counter(
        (t["ticket_id"], p, t[p]) for t in tickets for p in PEOPLE if t[p] is not None and t[p] not in world.synced_employees
    )


def test_rejects_by_reason(spark, world):
    groups = defaultdict(list)
    keys = {place(e): e["issue_key"] for e in world.elements}
    for r in jobs.sync_rejects(spark, world.root).collect():
        groups[r.reject_reason].append((r.run_id, keys.get(place(r))))
    got = jobs.reject_reason_counts(spark, world.root)
    assert result(got, ["reject_reason", "rejects", "runs", "tickets"]) == Counter(
        (reason, len(x), len({r for r, _ in x}), len({k for _, k in x} - {None})) for reason, x in groups.items()
    )
