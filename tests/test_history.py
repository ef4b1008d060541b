"""Ticket history across runs against a plain-Python version over the collected ticket rows."""

from collections import defaultdict

import pytest

from conftest import data_dir
from ticketlake.operators import history
from ticketlake.plans.inputs import SyncInputs
from ticketlake.schemas import ARRIVAL, OVERWRITTEN_COLUMNS


def _h(v):
    return tuple(v) if isinstance(v, list) else v


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def ticket_rows(request, spark):
    rows = SyncInputs(spark, data_dir(request.param)).rows.cache()
    return rows, [r.asDict() for r in rows.collect()]


def _states(plain):
    """ticket -> [(run_id, state tuple)] in run order; a run's state is its last row by arrival."""
    last = {}
    for r in plain:
        k = (r["ticket_id"], r["run_id"])
        a = tuple(r[c] for c in ARRIVAL)
        if k not in last or a > last[k][0]:
            last[k] = (a, r)
    per = defaultdict(list)
    for (t, run), (_, r) in last.items():
        per[t].append((run, r))
    return {t: sorted(v, key=lambda x: x[0]) for t, v in per.items()}


def test_ticket_state_history(ticket_rows):
    rows, plain = ticket_rows
    want = {}
    for t, runs in _states(plain).items():
        prev = None
        for run, r in runs:
            if prev is None:
                want[(t, run)] = (r["ticket_status"], r["assignee"], None)
            else:
                changed = [c for c in OVERWRITTEN_COLUMNS if _h(r[c]) != _h(prev[c])]
                if changed:
                    want[(t, run)] = (r["ticket_status"], r["assignee"], tuple(changed))
            prev = r
    got = {
        (r.ticket_id, r.run_id): (r.ticket_status, r.assignee, tuple(r.changed) if r.changed is not None else None)
        for r in history.ticket_state_history(rows).collect()
    }
    assert got == want


def test_status_transitions(ticket_rows):
    rows, plain = ticket_rows
    counts, tickets = defaultdict(int), defaultdict(set)
    for t, runs in _states(plain).items():
        for (_, a), (_, b) in zip(runs, runs[1:]):
            if a["ticket_status"] != b["ticket_status"]:
                k = (a["ticket_status"], b["ticket_status"])
                counts[k] += 1
                tickets[k].add(t)
    want = {k: (n, len(tickets[k])) for k, n in counts.items()}
    got = {(r.from_status, r.to_status): (r.transitions, r.tickets) for r in history.status_transitions(rows).collect()}
    assert got == want
