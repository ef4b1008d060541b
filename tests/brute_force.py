"""A plain-Python model of the sync, row by row, used to check the Spark jobs on small tables.

It follows the rules directly: copies of landed rows once, the latest readable response per
page, first reject reason per issue, flattening, rows applied one at a time in arrival order.
"""

from __future__ import annotations

import datetime as dt
import json
import re

import pandas as pd

MANDATORY = ["issuetype", "status", "creator", "assignee", "reporter", "labels", "created", "project", "issuelinks"]
PEOPLE = ["creator", "assignee", "reporter"]
DATES = ["created", "due", "updated", "resolutiondate"]
OBJECTS = {
    "issuetype": ["name"],
    "status": ["name"],
    "creator": ["name", "displayName"],
    "assignee": ["name", "displayName"],
    "reporter": ["name", "displayName"],
    "project": ["key", "name"],
    "resolution": ["name"],
    "problem": ["value"],
}
BUG = "is bug of"
KEPT = ["creator", "created_date"]
COLUMNS = [
    "ticket_id", "ticket_type", "ticket_status", "creator", "assignee", "reporter", "labels", "created_date",
    "due_date", "updated_date", "resolved_date", "resolution", "issuelinks", "problem_type", "project",
]


def parse(text):
    if text is None:
        return None
    try:
        return json.loads(text)
    except ValueError:
        return None


def text_date(s):
    if s is None:
        return None
    head = s[:10]
    if not re.fullmatch(r"\d{4}-\d{2}-\d{2}", head):
        return None
    try:
        return dt.date.fromisoformat(head)
    except ValueError:
        return None


def distinct_rows(pages: pd.DataFrame) -> list[dict]:
    seen, out = set(), []
    for r in pages.to_dict("records"):
        k = (r["run_id"], r["member_pos"], r["start_at"], r["fetched_at"])
        if k not in seen:
            seen.add(k)
            out.append(r)
    return out


def readable_issues(r):
    if r["error"] is not None and not (isinstance(r["error"], float) and pd.isna(r["error"])):
        return None
    doc = parse(r["body"])
    if isinstance(doc, dict) and isinstance(doc.get("issues"), list):
        return doc["issues"]
    return None


def elements(pages: pd.DataFrame, runs: pd.DataFrame, allow_unassigned=False) -> list[dict]:
    problem = dict(zip(runs["run_id"], runs["problem_field"]))
    latest = {}
    for r in distinct_rows(pages):
        issues = readable_issues(r)
        if issues is None:
            continue
        k = (r["run_id"], r["member_pos"], r["start_at"])
        if k not in latest or r["fetched_at"] > latest[k][0]["fetched_at"]:
            latest[k] = (r, issues)
    out = []
    for (run, mpos, start), (r, issues) in latest.items():
        for pos, e in enumerate(issues):
            key = e.get("key") if isinstance(e, dict) else None
            out.append(
                {
                    "run_id": run, "member_pos": mpos, "member": r["member"], "start_at": start,
                    "fetched_at": r["fetched_at"], "pos": pos,
                    "issue_key": key if isinstance(key, str) else None,
                    "e": e,
                    "reject_reason": reason(e, problem.get(run), allow_unassigned),
                }
            )
    return out


def _bad_obj(v, leaves):
    if v is None:
        return False
    if not isinstance(v, dict):
        return True
    return any(v.get(l) is not None and not isinstance(v.get(l), str) for l in leaves)


def reason(e, problem_field, allow_unassigned=False):
    if not isinstance(e, dict):
        return "malformed"
    f = e.get("fields")
    if f is not None and not isinstance(f, dict):
        return "malformed"
    f = f or {}
    get = dict(f)
    get["problem"] = f.get(problem_field) if problem_field else None
    bad = e.get("key") is not None and not isinstance(e.get("key"), str)
    for name, leaves in OBJECTS.items():
        bad = bad or _bad_obj(get.get(name), leaves)
    labels = get.get("labels")
    if labels is not None:
        bad = bad or not isinstance(labels, list) or any(x is not None and not isinstance(x, str) for x in labels)
    links = get.get("issuelinks")
    if links is not None:
        if not isinstance(links, list):
            bad = True
        else:
            for l in links:
                if l is None:
                    continue
                if not isinstance(l, dict):
                    bad = True
                    continue
                bad = bad or _bad_obj(l.get("type"), ["outward"]) or _bad_obj(l.get("outwardIssue"), ["key"])
    for d in DATES:
        v = get.get(d)
        bad = bad or (v is not None and not isinstance(v, str))
    if bad:
        return "malformed"
    if e.get("key") is None:
        return "missing:key"
    for name in MANDATORY:
        if name == "assignee" and allow_unassigned:
            continue
        v = get.get(name)
        if v is None or (name in PEOPLE and v.get("name") is None):
            return f"missing:{name}"
    for l in get.get("issuelinks") or []:
        if not isinstance(l, dict) or l.get("outwardIssue") is None:
            continue
        t = l.get("type")
        if t is None or (t.get("outward") == BUG and l["outwardIssue"].get("key") is None):
            return "bad_link"
    for d in DATES:
        v = get.get(d)
        if v is not None and text_date(v) is None:
            return "bad_date"
    return None


def ticket_row(el: dict, problem_field) -> dict:
    f = el["e"].get("fields") or {}
    labels = f.get("labels")
    links = [
        l["outwardIssue"].get("key")
        for l in (f.get("issuelinks") or [])
        if isinstance(l, dict) and l.get("outwardIssue") is not None and (l.get("type") or {}).get("outward") == BUG
    ]
    res = f.get("resolution")
    prob = f.get(problem_field) if problem_field else None
    person = lambda n: (f.get(n) or {}).get("name")
    return {
        "run_id": el["run_id"], "member_pos": el["member_pos"], "start_at": el["start_at"], "pos": el["pos"],
        "member": el["member"],
        "ticket_id": el["e"]["key"],
        "ticket_type": f["issuetype"].get("name"),
        "ticket_status": f["status"].get("name"),
        "creator": person("creator"),
        "assignee": person("assignee"),
        "reporter": person("reporter"),
        "labels": list(labels) if labels else None,
        "created_date": text_date(f.get("created")),
        "due_date": text_date(f.get("due")),
        "updated_date": text_date(f.get("updated")),
        "resolved_date": text_date(f.get("resolutiondate")),
        "resolution": "Unresolved" if res is None else res.get("name"),
        "issuelinks": links or None,
        "problem_type": (prob or {}).get("value") if isinstance(prob, dict) else None,
        "project": f["project"].get("name"),
    }


def ticket_rows(pages, runs, allow_unassigned=False) -> list[dict]:
    problem = dict(zip(runs["run_id"], runs["problem_field"]))
    return [
        ticket_row(el, problem.get(el["run_id"]))
        for el in elements(pages, runs, allow_unassigned)
        if el["reject_reason"] is None
    ]


def apply_in_order(store: dict, rows: list[dict]) -> dict:
    """Upsert rows one at a time in arrival order into a dict of ticket_id -> row."""
    table = {k: dict(v) for k, v in store.items()}
    for r in sorted(rows, key=lambda r: (r["run_id"], r["member_pos"], r["start_at"], r["pos"])):
        t = r["ticket_id"]
        new = {c: r[c] for c in COLUMNS}
        if t in table:
            for c in KEPT:
                new[c] = table[t][c]
        table[t] = new
    return table


def people(pages, runs, allow_unassigned=False):
    out = []
    for el in elements(pages, runs, allow_unassigned):
        if el["reject_reason"] is not None:
            continue
        f = el["e"]["fields"]
        for role in PEOPLE:
            p = f.get(role) or {}
            out.append((el["run_id"], role, p.get("name"), p.get("displayName")))
    return out


def employee_table(store: pd.DataFrame, incoming) -> dict:
    table = dict(zip(store["employee_id"], store["employee_name"]))
    names = {}
    for _, _, i, n in incoming:
        if i is None:
            continue
        names.setdefault(i, set()).add(n)
    for i, ns in names.items():
        if i in table:
            continue
        nn = [n for n in ns if n is not None]
        table[i] = min(nn) if nn else None
    return table
