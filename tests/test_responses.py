"""Landed responses of odd shape: one bad issue or a very long body never costs a page."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from ticketlake.operators.issues import issue_elements
from ticketlake.operators.pages import page_facts
from ticketlake.schemas import LANDED_PAGE_SCHEMA

ISSUE = (
    '{"key":"P-%d","fields":{"issuetype":{"name":"Bug"},"status":{"name":"Open"},"creator":{"name":"A"},'
    '"assignee":{"name":"A"},"reporter":{"name":"A"},"labels":[],"created":"2021-03-01T00:00:00.000+0000",'
    '"project":{"key":"P","name":"P"},"issuelinks":[],"cf":{"value":"x"}%s}}'
)
A, B = ISSUE % (1, ""), ISSUE % (2, "")

# Made-up bodies: the page's status and the verdict of each issue.
BODIES = [
    (f'{{"issues":[{A},{B}],"total":2}}', "open", [None, None]),
    (f'{{"issues":[{A}]}} <html>', "bad_page", []),
    (f'{{"issues":[{A}]}}{{"issues":[{B}]}}', "bad_page", []),
    (f'{{"issues":[{A}]}},{{"issues":[{B}]}}', "bad_page", []),
    (f'{{"issues":[{ISSUE % (1, ",%s:1,%s:2")},{B}]}}' % (('"twice"',) * 2), "open", ["malformed", None]),
    (f'{{"issues":["{{}}",{B},3,null,"x"]}}', "open", ["malformed", None, "malformed", "malformed", "malformed"]),
    ('{"issues":[]}', "empty_page", []), ('{"issues":[]}] <html>', "bad_page", []), ('{"issues":[]}} {"a":1}', "bad_page", []),
    ('{"issues":{}}', "bad_page", []), ("[]", "bad_page", []), ("", "bad_page", []), (None, "bad_page", []),
]


@pytest.fixture
def runs(spark):
    return spark.createDataFrame([(1, "cf")], "run_id long, problem_field string")


def test_one_bad_issue_costs_only_itself(spark, runs):
    now = datetime(2025, 1, 1)
    rows = [(1, 0, "A", k, 50, now, now, 200, body, None) for k, (body, _, _) in enumerate(BODIES)]
    pages = spark.createDataFrame(rows, LANDED_PAGE_SCHEMA)
    assert dict(page_facts(pages).select("start_at", "status").collect()) == {k: s for k, (_, s, _) in enumerate(BODIES)}
    verdicts = {k: [] for k in range(len(BODIES))}
    for r in issue_elements(pages, runs).orderBy("start_at", "pos").collect():
        verdicts[r["start_at"]].append(r["reject_reason"])
        assert r["reject_reason"] or r["problem"]["value"] == "x"
    assert verdicts == {k: v for k, (_, _, v) in enumerate(BODIES)}


def test_a_long_body_is_read(spark, runs):
    now = datetime(2025, 1, 1)
    page = spark.createDataFrame([(1, 0, "A", 0, 50, now, now, 200, None, None)], LANDED_PAGE_SCHEMA)
    issue = F.lit(ISSUE % (1, ',"description":"'))
    long_issue = F.concat(F.regexp_replace(issue, r'"\}\}$', '"'), F.repeat(F.concat(F.lit("long "), "id"), 400_000), F.lit('"}}'))
    body = F.concat(F.lit('{"issues":['), F.array_join(F.array_repeat(long_issue, 10), ","), F.lit("]}"))
    pages = page.drop("body").join(spark.range(1)).withColumn("body", body).select(*LANDED_PAGE_SCHEMA.fieldNames())
    found = issue_elements(pages, runs).select("pos", "reject_reason").collect()
    assert len(found) == 10 and all(r["reject_reason"] is None for r in found)


def test_dates_do_not_depend_on_the_session_time_zone(spark):
    from ticketlake.operators.reports import utc_date

    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        text = spark.createDataFrame([("2021-03-14T04:30:00.000+0400",), ("2021-03-14T23:30:00.000-0100",)], "t string")
        assert [str(r[0]) for r in text.select(utc_date(F.col("t"))).collect()] == ["2021-03-14", "2021-03-15"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_backlog_counts_each_month(spark):
    import duckdb

    from ticketlake.operators.reports import BACKLOG_BY_MONTH_SQL, backlog_by_month

    rows = [("a", "2021-01-05", None), ("a", "2021-01-31", "2021-03-01"), ("a", "2021-02-01", "2021-01-20"),
            (None, "2021-05-01", "2021-05-01"), ("b", None, "2021-07-01"), ("a", "2022-01-01", "2022-02-28")]
    tickets = spark.createDataFrame(rows, "project string, c string, r string").selectExpr(
        "project", "cast(c AS date) AS created_date", "cast(r AS date) AS resolved_date"
    )
    with duckdb.connect() as db:
        db.register("tickets", tickets.toArrow())
        expected = db.sql(BACKLOG_BY_MONTH_SQL).fetchall()
    assert sorted(map(str, map(tuple, backlog_by_month(tickets).collect()))) == sorted(map(str, expected))


def test_a_strict_sync_without_rejects_loads(spark, runs, tmp_path):
    from ticketlake.plans.sync import SyncTargets, sync
    from ticketlake.schemas import EMPLOYEE_SCHEMA, TICKET_SCHEMA

    now = datetime(2025, 1, 1)
    bodies = [f'{{"issues":[{A},{B}]}}', '{"issues":[]}']
    pages = spark.createDataFrame([(1, 0, "A", k, 50, now, now, 200, b, None) for k, b in enumerate(bodies)], LANDED_PAGE_SCHEMA)
    tickets, people = spark.createDataFrame([], TICKET_SCHEMA), spark.createDataFrame([], EMPLOYEE_SCHEMA)
    targets = SyncTargets(spark, str(tmp_path / "sync"))
    result = sync(spark, pages, runs, tickets, people, targets, version=0, strict=True)
    assert result.loaded and result.rows_written == {"rejects": 0, "employee": 1, "ticket": 2}
    assert {r["ticket_id"] for r in targets.ticket_table().collect()} == {"P-1", "P-2"}
    assert targets.reject_table().count() == 0
