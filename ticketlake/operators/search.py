"""The search: which tickets belong to which member, and the requests that fetch them.

The tracker evaluates the search text on its side; here the same predicates are Spark columns,
so they also apply to landed data.  A reporter-or-assignee match is written as equi-joins on a
ticket's people, never as a join on an OR condition, which would plan as a nested loop.  Member
lists are not broadcast by hint: Spark broadcasts them when their measured size is under
spark.sql.autoBroadcastJoinThreshold (a few dozen entries always are) and plans a sort-merge
join otherwise, so an unexpectedly large list cannot exhaust executor memory.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlake.functions.columns import search_text_escape
from ticketlake.operators.merge import collapse_batch
from ticketlake.schemas import REQUESTED_FIELDS, TICKET_COLUMNS

DEFAULT_SINCE = "2021-01-01"


def created_since(since: str = DEFAULT_SINCE) -> Column:
    """Inclusive lower bound on the date written in the creation timestamp text."""
    return F.col("created_date") >= F.lit(since).cast("date")


def filter_created_since(rows: DataFrame, since: str = DEFAULT_SINCE) -> DataFrame:
    return rows.where(created_since(since))


def filter_members(rows: DataFrame, members: DataFrame) -> DataFrame:
    """Rows some member in `members` (column member) reported or is assigned, each row once.

    Two left equi-joins against the distinct member ids flag a reporter match and an assignee
    match; ids are distinct, so no row is repeated.  With a small member list both joins are
    broadcast hash joins and the rows are not shuffled."""
    ids = members.select(F.col("member")).distinct()
    rep = ids.select(F.col("member").alias("_r"), F.lit(True).alias("_is_r"))
    asg = ids.select(F.col("member").alias("_a"), F.lit(True).alias("_is_a"))
    flagged = rows.join(rep, F.col("reporter") == F.col("_r"), "left").join(
        asg, F.col("assignee") == F.col("_a"), "left"
    )
    return flagged.where(F.col("_is_r").isNotNull() | F.col("_is_a").isNotNull()).drop(
        "_r", "_is_r", "_a", "_is_a"
    )


def filter_search(rows: DataFrame, predicate) -> DataFrame:
    """Apply a caller-supplied predicate: a Column or SQL expression text over the row columns."""
    return rows.where(F.expr(predicate) if isinstance(predicate, str) else predicate)


def member_ticket_fanout(tickets: DataFrame, members: DataFrame) -> DataFrame:
    """One row per member entry and ticket the member reported or is assigned.

    Each ticket is exploded into its distinct people (one or two), then equi-joined to the
    member entries; role tells reporter, assignee or both."""
    people = tickets.select(
        "ticket_id",
        "reporter",
        "assignee",
        F.explode(F.array_distinct(F.filter(F.array("reporter", "assignee"), lambda p: p.isNotNull()))).alias(
            "member"
        ),
    )
    entries = members.select("team", "member_pos", "member")
    j = people.join(entries, "member")
    is_rep = F.col("reporter") == F.col("member")
    is_asg = F.col("assignee") == F.col("member")
    return j.select(
        "team",
        "member_pos",
        "member",
        "ticket_id",
        F.when(is_rep & is_asg, F.lit("both")).when(is_rep, F.lit("reporter")).otherwise(F.lit("assignee")).alias("role"),
    )


def team_ticket_search(rows: DataFrame, members: DataFrame, since: str = DEFAULT_SINCE) -> DataFrame:
    """Tickets the given members reported or are assigned, created on or after `since`, one row
    per ticket collapsed in arrival order."""
    kept = filter_members(filter_created_since(rows, since), members)
    return collapse_batch(kept).select(*TICKET_COLUMNS)


def with_search_text(searches: DataFrame) -> DataFrame:
    """Adds `jql` and `fields`, what a request sends, to rows of a member and the columns of its run.

    Member and project values are quoted, with backslash and double quote escaped, so an id
    cannot change the meaning of the search text."""
    m = search_text_escape(F.col("member"))
    k = search_text_escape(F.col("project_key"))
    jql = F.concat(
        F.lit('(reporter = "'), m, F.lit('" or assignee = "'), m, F.lit('") and project = "'), k,
        F.lit('" and created >= '), F.date_format("since_date", "yyyy-MM-dd"),
    )
    fields = F.array(*[F.lit(f) for f in REQUESTED_FIELDS], F.col("problem_field"))
    return searches.withColumns({"jql": jql, "fields": fields})


def build_search_requests(runs: DataFrame, members: DataFrame) -> DataFrame:
    """The first request of every member search of every run: search text, fields, paging."""
    searches = runs.join(members.select("team", "member_pos", "member"), "team")
    return with_search_text(searches).select(
        "run_id", "member_pos", "member", "jql", "fields", F.lit(0).alias("start_at"), F.col("page_size").alias("max_results")
    )


def requests_to_repeat(plan: DataFrame, gaps: DataFrame, runs: DataFrame) -> DataFrame:
    """The requests of a retry plan as the fetcher takes them.

    stop_at is the offset at which a gap ends and the pages already landed go on, else null."""
    ends = gaps.where("kind = 'gap'").select(
        "run_id", "member_pos", F.col("expected_start").alias("start_at"), F.lit("gap").alias("reason"),
        F.col("start_at").alias("stop_at"),
    )
    searches = plan.join(ends, ["run_id", "member_pos", "start_at", "reason"], "left").join(runs, "run_id")
    return with_search_text(searches).select(
        "run_id", "member_pos", "member", "jql", "fields", "start_at", "max_results", "stop_at"
    )


# DuckDB statement over sync_runs and team_members stating what build_search_requests returns;
# tests compare the two.
BUILD_SEARCH_REQUESTS_SQL = """
WITH q AS (
    SELECT r.run_id, m.member_pos, m.member, r.project_key, r.since_date, r.page_size, r.problem_field,
           replace(replace(m.member, '\\', '\\\\'), '"', '\\"') AS m_q,
           replace(replace(r.project_key, '\\', '\\\\'), '"', '\\"') AS k_q
    FROM sync_runs r JOIN team_members m ON m.team = r.team
)
SELECT run_id, member_pos, member,
       '(reporter = "' || m_q || '" or assignee = "' || m_q || '") and project = "' || k_q
           || '" and created >= ' || strftime(since_date, '%Y-%m-%d') AS jql,
       ['status', 'issuetype', 'creator', 'assignee', 'reporter', 'labels', 'created', 'due', 'updated',
        'resolutiondate', 'project', 'resolution', 'issuelinks', problem_field] AS fields,
       0 AS start_at, page_size AS max_results
FROM q
"""
