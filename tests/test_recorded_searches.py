"""Searches followed through recorded responses, load reports and families, against plain Python."""

import json
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from ticketlake.operators import graph
from ticketlake.operators.reports import bug_link_edges
from ticketlake.plans import jobs
from ticketlake.plans.inputs import SyncInputs
from ticketlake.sources.recorded import follow_searches
from ticketlake.sources.tables import read_table

REQUEST = "run_id long, member_pos int, member string, jql string, fields array<string>, start_at int, max_results int"


def count_issues(answer):
    """Issues of an answer (http_status, body, error), 0 where the search cannot go on."""
    if answer is None or answer[2] is not None or answer[1] is None:
        return 0
    try:
        body = json.loads(answer[1])
    except ValueError:
        return 0
    issues = body.get("issues") if isinstance(body, dict) else None
    return len(issues) if isinstance(issues, list) else 0


def follow(requests, answers):
    sent = {}
    for r in requests:
        start = r["start_at"]
        while True:
            answer = answers.get((r["jql"], start, r["max_results"]))
            sent[r["run_id"], r["member_pos"], start] = answer or (None, None, None)
            n = count_issues(answer)
            start += n
            if not n or (r.get("stop_at") is not None and start >= r["stop_at"]):
                break
    return sent


def sent_requests(df):
    rows = df.collect()
    found = {(r.run_id, r.member_pos, r.start_at): (r.http_status, r.body, r.error) for r in rows}
    assert len(found) == len(rows)
    return found


def recorded_answers(spark, root):
    rows = read_table(spark, root, "tracker_responses").collect()
    return {(r.jql, r.start_at, r.max_results): (r.http_status, r.body, r.error) for r in rows}


def test_how_searches_end(spark):
    # Made-up responses: each page holds as many issues as its number says.
    def page(n):
        return json.dumps({"issues": [{}] * n})

    rows = [
        ("a", 0, 2, 200, page(2), None), ("a", 2, 2, 200, page(1), None), ("a", 3, 2, 200, page(0), None),
        ("a", 5, 2, 200, page(2), None), ("b", 0, 2, 200, page(2), None), ("b", 2, 2, None, None, "timeout"),
        ("c", 0, 2, 502, "<html>", None), ("d", 0, 2, 200, page(2), None),
    ]
    responses = spark.createDataFrame(
        rows, "jql string, start_at int, max_results int, http_status int, body string, error string"
    )
    requests = [(1, k, "M", jql, [], start, 2, stop) for k, (jql, start, stop) in enumerate(
        [("a", 0, None), ("b", 0, None), ("c", 0, None), ("d", 0, None), ("none", 0, None), ("a", 0, 2), ("a", 0, 3)]
    )] + [(1, 0, "M", "a", [], 2, 2, None)]
    got = sent_requests(follow_searches(spark.createDataFrame(requests, REQUEST + ", stop_at int"), responses))
    offsets = defaultdict(list)
    for _, member_pos, start in sorted(got):
        offsets[member_pos].append(start)
    assert offsets == {0: [0, 2, 3], 1: [0, 2], 2: [0], 3: [0, 2], 4: [0], 5: [0], 6: [0, 2]}
    assert got[1, 3, 2] == (None, None, None)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_failed_searches_are_sent_again(spark, folder):
    root = data_dir(folder)
    inp = SyncInputs(spark, root)
    gaps = {(r.run_id, r.member_pos, r.expected_start): r.start_at for r in jobs.paging_gaps(spark, root).collect() if r.kind == "gap"}
    runs = {r.run_id: r for r in inp.runs.collect()}
    requests = []
    for r in jobs.retry_plan(spark, root).collect():
        run = runs[r.run_id]
        jql = (f'(reporter = "{r.member}" or assignee = "{r.member}") and project = "{run.project_key}" '
               f"and created >= {run.since_date}")
        stop = gaps[r.run_id, r.member_pos, r.start_at] if r.reason == "gap" else None
        requests.append({**r.asDict(), "jql": jql, "stop_at": stop})
    assert requests
    assert sent_requests(jobs.refetch_failed_searches(spark, root)) == follow(requests, recorded_answers(spark, root))


def test_sync_from_tracker_loads_what_the_answers_hold(spark):
    root = data_dir("odd")
    inp = SyncInputs(spark, root)
    latest = {}
    for r in sorted(inp.runs.collect(), key=lambda r: r.run_id):
        latest[r.project_key] = r.run_id
    first = [r.asDict() for r in jobs.build_search_requests(spark, root).collect() if r.run_id in latest.values()]
    keys = set()
    for answer in follow(first, recorded_answers(spark, root)).values():
        if count_issues(answer):
            keys |= {i.get("key") for i in json.loads(answer[1])["issues"] if isinstance(i, dict)}
    stored = {r.ticket_id for r in inp.ticket_store.collect()}
    table = jobs.sync_from_tracker(spark, root)
    loaded = {r.ticket_id for r in table.collect()}
    assert table.count() == len(loaded)
    assert stored < loaded <= stored | keys


def test_load_report(spark):
    root = data_dir("odd")
    inp = SyncInputs(spark, root)
    tickets = {r.ticket_id for r in inp.ticket_store.collect()}
    employees = {r.employee_id for r in inp.employee_store.collect()}
    by_run = defaultdict(lambda: (set(), set()))
    for r in inp.rows.select("run_id", "ticket_id", "creator", "assignee", "reporter").collect():
        by_run[r.run_id][0].add(r.ticket_id)
        by_run[r.run_id][1].update(p for p in (r.creator, r.assignee, r.reporter) if p is not None)
    bad = defaultdict(int)
    for r in jobs.sync_rejects(spark, root).collect():
        bad[r.run_id] += 1
    want, rejected = {}, 0
    for run in sorted(r.run_id for r in inp.runs.collect()):
        new = by_run[run][0] - tickets, by_run[run][1] - employees
        tickets |= new[0]
        employees |= new[1]
        rejected += bad[run]
        want[run, "ticket"] = (len(new[0]), len(by_run[run][0]) - len(new[0]), len(tickets))
        want[run, "employee"] = (len(new[1]), 0, len(employees))
        want[run, "rejects"] = (bad[run], 0, rejected)
    got = jobs.sync_load_report(spark, root).collect()
    assert {(r.run_id, r.table_name): (r.inserted, r.updated, r.rows_after) for r in got} == want
    assert len(got) == len(want)


def families_of(edges):
    family = {}
    for a, b in edges:
        joined = family.get(a, {a}) | family.get(b, {b})
        family.update(dict.fromkeys(joined, joined))
    return {(k, min(f), len(f)) for k, f in family.items()}


def test_families(spark):
    table = SyncInputs(spark, data_dir("odd")).ticket_table
    stored = [(r.ticket_id, r.target) for r in bug_link_edges(table).collect()]
    # Made up: a chain, a ring, a ticket linked to itself, and a link without a target.
    odd = [(f"C-{k}", f"C-{k + 1}") for k in range(40)] + [("R-1", "R-2"), ("R-2", "R-1"), ("S-1", "S-1")]
    for edges in (stored, odd):
        df = spark.createDataFrame([*edges, ("N-1", None)], "ticket_id string, target string")
        assert {tuple(r) for r in graph.families(df).collect()} == families_of(edges)
