"""Reports over the synced tables against plain-Python versions over the collected table."""

from collections import Counter, defaultdict, deque

import pytest

from conftest import data_dir
from ticketlake.operators import graph, reports
from ticketlake.plans.inputs import SyncInputs

FOLDERS = ["odd", "sf0.001"]


@pytest.fixture(scope="module", params=FOLDERS)
def synced(request, spark):
    inp = SyncInputs(spark, data_dir(request.param))
    table = inp.ticket_table.cache()
    return inp, table, [r.asDict() for r in table.collect()]


def test_label_counts(synced):
    _, table, rows = synced
    tickets, occurrences = Counter(), Counter()
    for r in rows:
        for lab in r["labels"] or []:
            occurrences[lab] += 1
        for lab in set(r["labels"] or []):
            tickets[lab] += 1
    got = {r.label: (r.tickets, r.occurrences) for r in reports.label_counts(table).collect()}
    assert got == {k: (tickets[k], occurrences[k]) for k in occurrences}


def test_open_tickets_per_member(synced):
    inp, table, rows = synced
    open_rows = [r for r in rows if r["resolution"] == "Unresolved"]
    want = {}
    for m in inp.members.collect():
        a = sum(r["assignee"] == m.member for r in open_rows)
        p = sum(r["reporter"] == m.member for r in open_rows)
        e = sum(m.member in (r["assignee"], r["reporter"]) for r in open_rows)
        want[(m.team, m.member_pos, m.member)] = (a, p, e)
    got = {
        (r.team, r.member_pos, r.member): (r.assigned, r.reported, r.either)
        for r in reports.open_tickets_per_member(table, inp.members).collect()
    }
    assert got == want


def _edges(rows):
    out = Counter()
    for r in rows:
        for t in r["issuelinks"] or []:
            out[(r["ticket_id"], t)] += 1
    return out


def test_bug_link_edges(synced):
    _, table, rows = synced
    ids = {r["ticket_id"] for r in rows}
    want = {(s, t): (n, t in ids) for (s, t), n in _edges(rows).items()}
    got = {(r.ticket_id, r.target): (r.links, r.target_known) for r in reports.bug_link_edges(table).collect()}
    assert got == want


def test_bug_link_reachability(spark, synced):
    _, table, rows = synced
    adj = defaultdict(set)
    for s, t in _edges(rows):
        adj[s].add(t)
    want = {}
    for s in list(adj):
        seen, q = {}, deque((t, 1) for t in adj[s])
        while q:
            v, h = q.popleft()
            if v in seen:
                continue
            seen[v] = h
            q.extend((w, h + 1) for w in adj.get(v, ()) if w not in seen)
        want.update({(s, v): h for v, h in seen.items()})
    got = {(r.ticket_id, r.reachable): r.hops for r in graph.reachability(spark, reports.bug_link_edges(table)).collect()}
    assert got == want


def test_reachability_cycles_and_repeats(spark):
    # Made-up link graph: a cycle a->b->c->a, a repeated edge, and a dangling target.
    edges = spark.createDataFrame(
        [("a", "b"), ("b", "c"), ("c", "a"), ("a", "b"), ("c", "x")], "ticket_id STRING, target STRING"
    )
    got = {(r.ticket_id, r.reachable): r.hops for r in graph.reachability(spark, edges).collect()}
    assert got[("a", "a")] == 3 and got[("a", "x")] == 3 and got[("c", "x")] == 1
    assert len(got) == 12
