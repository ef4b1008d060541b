"""Page-level facts of landed search responses and the extract-health reports built on them.

Every report here works on a narrow per-row projection (`page_facts`): the body is parsed once
on the map side and reduced to a few flags and counts, so only small rows cross a shuffle.  The
body text itself is shuffled only where a report must return it (bad-page rejects).
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlake.functions.json import parse_response
from ticketlake.schemas import LANDED_PAGE_COLUMNS, LANDED_ROW_KEY

SEARCH_KEY = ["run_id", "member_pos"]


def page_facts(pages: DataFrame, keep_body: bool = False) -> DataFrame:
    """One row per distinct landed row with its outcome, issue count and the server's total.

    status is 'fetch_error' (transport error), 'bad_page' (no error, but the body is not a JSON
    object holding an issues array), 'empty_page' (readable, no issues) or 'open' (readable, with
    issues).  Rows equal in the landed-row key are copies of one response, so de-duplicating on
    that key after the projection keeps the shuffle narrow.
    """
    pages = pages.withColumn("doc", parse_response(F.col("body")))
    issues = F.col("doc.issues")
    n = F.size(issues)
    status = (
        F.when(F.col("error").isNotNull(), F.lit("fetch_error"))
        .when(issues.isNull(), F.lit("bad_page"))
        .when(n == 0, F.lit("empty_page"))
        .otherwise(F.lit("open"))
    )
    raw = F.when(F.col("error").isNotNull(), F.col("error")).when(issues.isNull(), F.col("body"))
    facts = pages.select(
        *LANDED_ROW_KEY,
        "member",
        "max_results",
        "landed_at",
        status.alias("status"),
        F.when(F.col("error").isNull() & issues.isNotNull(), n).alias("n_issues"),
        F.when(F.col("error").isNull() & issues.isNotNull(), F.col("doc.total").try_cast("bigint")).alias(
            "total"
        ),
        *([raw.alias("raw")] if keep_body else []),
    )
    return facts.dropDuplicates(LANDED_ROW_KEY)


def readable(status):
    return status.isin("empty_page", "open")


def distinct_landed(pages: DataFrame) -> DataFrame:
    """Landed rows with identical copies removed (rows equal in the landed-row key are copies)."""
    return pages.select(*LANDED_PAGE_COLUMNS).dropDuplicates(LANDED_ROW_KEY)


def duplicate_landed_pages(pages: DataFrame) -> DataFrame:
    """Groups of copies of one landed row that occur more than once.

    Rows that are equal in the landed-row key are copies, so no response text is read."""
    return pages.groupBy(*LANDED_ROW_KEY).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def latest_readable(facts: DataFrame) -> DataFrame:
    """The readable row of each page (run, member position, offset) with the latest fetch time."""
    r = facts.where(readable(F.col("status")))
    return r.groupBy(*SEARCH_KEY, "start_at").agg(
        F.max_by(F.struct("fetched_at", "n_issues", "total"), F.col("fetched_at")).alias("p")
    ).select(*SEARCH_KEY, "start_at", "p.fetched_at", "p.n_issues", "p.total")


def search_completeness(facts: DataFrame) -> DataFrame:
    """How every search (run, member position) ended, and what it returned against the total.

    Its rows are ordered by offset, then fetch time; the last one decides end_reason.  A retried
    failure followed by a response at the same offset therefore ends as that response.  returned
    counts the issue elements of each page's latest readable version; reported_total is the total
    of the first readable row.
    """
    order = F.struct("start_at", "fetched_at")
    ends = facts.groupBy(*SEARCH_KEY).agg(
        F.max_by("member", order).alias("member"),
        F.max_by("status", order).alias("end_reason"),
        F.min_by("total", F.when(readable(F.col("status")), order)).alias("reported_total"),
    )
    returned = latest_readable(facts).groupBy(*SEARCH_KEY).agg(F.sum("n_issues").alias("returned"))
    return ends.join(returned, SEARCH_KEY, "left").select(
        *SEARCH_KEY,
        "member",
        "end_reason",
        F.coalesce(F.col("returned"), F.lit(0)).cast("bigint").alias("returned"),
        F.col("reported_total").cast("bigint").alias("reported_total"),
        (F.col("reported_total") - F.coalesce(F.col("returned"), F.lit(0))).cast("bigint").alias("missing"),
    )


def paging_gaps(facts: DataFrame) -> DataFrame:
    """Offsets where a search skipped or re-read issues.

    Each readable page after the first is expected at the previous offset plus the previous
    page's issue count; a first readable page not at 0 is a gap from 0.  The window is per search,
    so a partition holds one search's page list, never a whole member's history.
    """
    w = Window.partitionBy(*SEARCH_KEY).orderBy("start_at")
    pages = latest_readable(facts).select(
        *SEARCH_KEY,
        "start_at",
        F.coalesce(F.lag(F.col("start_at") + F.col("n_issues")).over(w), F.lit(0)).alias("expected_start"),
    )
    return pages.where(F.col("start_at") != F.col("expected_start")).select(
        *SEARCH_KEY,
        F.col("expected_start").cast("int").alias("expected_start"),
        F.col("start_at").cast("int").alias("start_at"),
        F.when(F.col("start_at") > F.col("expected_start"), F.lit("gap")).otherwise(F.lit("overlap")).alias("kind"),
        F.abs(F.col("start_at") - F.col("expected_start")).cast("int").alias("count"),
    )


def retry_plan(facts: DataFrame, runs: DataFrame) -> DataFrame:
    """Page requests to send again: where a search stopped on a failure, and every gap.

    When a failure and a gap name the same offset, the failure reason is kept."""
    order = F.struct("start_at", "fetched_at")
    ends = facts.groupBy(*SEARCH_KEY).agg(
        F.max_by(F.struct("status", "start_at", "member"), order).alias("last")
    )
    failed = ends.where(F.col("last.status").isin("fetch_error", "bad_page")).select(
        *SEARCH_KEY, F.col("last.start_at").alias("start_at"), F.col("last.status").alias("reason"), F.lit(0).alias("rank")
    )
    gaps = paging_gaps(facts).where(F.col("kind") == "gap").select(
        *SEARCH_KEY, F.col("expected_start").alias("start_at"), F.lit("gap").alias("reason"), F.lit(1).alias("rank")
    )
    members = ends.select(*SEARCH_KEY, F.col("last.member").alias("member"))
    plan = (
        failed.unionByName(gaps)
        .groupBy(*SEARCH_KEY, "start_at")
        .agg(F.min_by("reason", "rank").alias("reason"))
    )
    return (
        plan.join(members, SEARCH_KEY)
        .join(runs.select("run_id", F.col("page_size").alias("max_results")), "run_id", "left")
        .select(*SEARCH_KEY, "member", F.col("start_at").cast("int"), "max_results", "reason")
    )


def late_landed_pages(facts: DataFrame, runs: DataFrame) -> DataFrame:
    """Landed rows that arrived after a later run of the same project had started.

    Within a project, later runs have higher ids.  The run that overtook a row is the lowest later
    one that had started, so only later runs that start before every run between them and the
    row's own can be it.  Each run gets that short list, ordered by id, and a row takes the first
    that fits."""
    project = Window.partitionBy("project_key").orderBy("run_id")
    starts = F.collect_list(F.struct("run_id", "started_at")).over(
        project.rowsBetween(1, Window.unboundedFollowing)
    )
    earliest = F.aggregate(
        starts,
        F.array().cast("array<struct<run_id: bigint, started_at: timestamp>>"),
        lambda found, r: F.when(
            (F.size(found) == 0) | (r["started_at"] < F.try_element_at(found, F.lit(-1))["started_at"]),
            F.array_append(found, r),
        ).otherwise(found),
    )
    later = runs.select("run_id", earliest.alias("later"))
    rows = facts.select(*LANDED_ROW_KEY, "landed_at").join(later, "run_id")
    overtaken = F.filter("later", lambda r: r["started_at"] < F.col("landed_at"))
    return rows.withColumn("overtaken_by", F.try_element_at(overtaken, F.lit(1))["run_id"]).where(
        F.col("overtaken_by").isNotNull()
    ).select(
        *LANDED_ROW_KEY,
        "landed_at",
        "overtaken_by",
        F.floor(
            (F.unix_micros("landed_at") - F.unix_micros("fetched_at")) / F.lit(1_000_000)
        ).cast("bigint").alias("delay"),
    )


def run_timings(facts: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run: searches and pages landed, first and last fetch, fetch duration and late rows."""
    per_run = facts.groupBy("run_id").agg(
        F.count_distinct("member_pos").alias("searches"),
        F.count(F.lit(1)).alias("pages"),
        F.min("fetched_at").alias("first_fetch"),
        F.max("fetched_at").alias("last_fetch"),
    )
    late = late_landed_pages(facts, runs).groupBy("run_id").agg(F.count(F.lit(1)).alias("late_rows"))
    out = runs.select("run_id", "team", "project_key", "started_at").join(per_run, "run_id", "left").join(
        late, "run_id", "left"
    )
    return out.select(
        "run_id",
        "team",
        "project_key",
        "started_at",
        F.coalesce(F.col("searches"), F.lit(0)).cast("bigint").alias("searches"),
        F.coalesce(F.col("pages"), F.lit(0)).cast("bigint").alias("pages"),
        "first_fetch",
        "last_fetch",
        F.floor(
            (F.unix_micros("last_fetch") - F.unix_micros("started_at")) / F.lit(1_000_000)
        ).cast("bigint").alias("seconds"),
        F.coalesce(F.col("late_rows"), F.lit(0)).cast("bigint").alias("late_rows"),
    )


def run_summary(facts: DataFrame, elements: DataFrame) -> DataFrame:
    """Per search: pages, failures, bad pages, issues accepted and rejected, tickets, complete."""
    k = SEARCH_KEY
    p = facts.groupBy(*k).agg(
        F.min("member").alias("member"),
        F.count(F.lit(1)).alias("pages"),
        F.sum((F.col("status") == "fetch_error").cast("long")).alias("failed_requests"),
        F.sum((F.col("status") == "bad_page").cast("long")).alias("bad_pages"),
        F.bool_or(F.col("status") == "empty_page").alias("has_empty"),
    )
    e = elements.groupBy(*k).agg(
        F.count(F.lit(1)).alias("issues"),
        F.sum(F.col("reject_reason").isNull().cast("long")).alias("accepted"),
        F.sum(F.col("reject_reason").isNotNull().cast("long")).alias("rejected"),
        F.count_distinct(F.when(F.col("reject_reason").isNull(), F.col("issue_key"))).alias("tickets"),
    )
    j = p.join(e, k, "left")
    return j.select(
        *k,
        "member",
        "pages",
        "failed_requests",
        "bad_pages",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("issues", "accepted", "rejected", "tickets")],
        (F.col("has_empty") & (F.col("bad_pages") == 0)).alias("complete"),
    )


def failed_pages(facts: DataFrame) -> DataFrame:
    """The rejects among page facts that carry their raw text."""
    return facts.where(F.col("status").isin("fetch_error", "bad_page")).select(
        "run_id",
        "member_pos",
        "member",
        "start_at",
        "fetched_at",
        F.lit(None).cast("int").alias("pos"),
        F.col("status").alias("reject_reason"),
        "raw",
    )


# DuckDB statements over the stored tables (registered under their table names) stating what
# three of the reports above return; tests compare the Spark reports with them.

DUPLICATE_LANDED_PAGES_SQL = """
SELECT run_id, member_pos, start_at, fetched_at, count(*) AS copies
FROM search_pages
GROUP BY run_id, member_pos, member, start_at, max_results, fetched_at, landed_at, http_status, body, error
HAVING count(*) > 1
"""

LATE_LANDED_PAGES_SQL = """
WITH landed AS (
    SELECT DISTINCT p.run_id, p.member_pos, p.start_at, p.fetched_at, p.landed_at, r.project_key
    FROM search_pages p JOIN sync_runs r ON p.run_id = r.run_id
)
SELECT l.run_id, l.member_pos, l.start_at, l.fetched_at, l.landed_at,
       min(o.run_id) AS overtaken_by,
       CAST(floor((epoch_us(l.landed_at) - epoch_us(l.fetched_at)) / 1000000.0) AS BIGINT) AS delay
FROM landed l
JOIN sync_runs o ON o.project_key = l.project_key AND o.run_id > l.run_id AND o.started_at < l.landed_at
GROUP BY l.run_id, l.member_pos, l.start_at, l.fetched_at, l.landed_at
"""

RUN_TIMINGS_SQL = """
WITH landed AS (
    SELECT DISTINCT run_id, member_pos, start_at, fetched_at FROM search_pages
), per_run AS (
    SELECT run_id, count(DISTINCT member_pos) AS searches, count(*) AS pages,
           min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch
    FROM landed GROUP BY run_id
), late AS (
    SELECT run_id, count(*) AS late_rows FROM (""" + LATE_LANDED_PAGES_SQL + """) GROUP BY run_id
)
SELECT r.run_id, r.team, r.project_key, r.started_at,
       coalesce(p.searches, 0) AS searches, coalesce(p.pages, 0) AS pages,
       p.first_fetch, p.last_fetch,
       CAST(floor((epoch_us(p.last_fetch) - epoch_us(r.started_at)) / 1000000.0) AS BIGINT) AS seconds,
       coalesce(l.late_rows, 0) AS late_rows
FROM sync_runs r
LEFT JOIN per_run p ON p.run_id = r.run_id
LEFT JOIN late l ON l.run_id = r.run_id
"""

PAGING_GAPS_SQL = """
WITH readable AS (
    SELECT run_id, member_pos, start_at, fetched_at,
           json_array_length(CAST(body AS JSON), '$.issues') AS n_issues
    FROM search_pages
    WHERE error IS NULL AND json_valid(body) AND json_type(CAST(body AS JSON)) = 'OBJECT'
      AND json_type(CAST(body AS JSON), '$.issues') = 'ARRAY'
), latest AS (
    SELECT run_id, member_pos, start_at, arg_max(n_issues, fetched_at) AS n_issues
    FROM readable GROUP BY run_id, member_pos, start_at
), ordered AS (
    SELECT run_id, member_pos, start_at,
           coalesce(lag(start_at + n_issues) OVER (PARTITION BY run_id, member_pos ORDER BY start_at), 0)
               AS expected_start
    FROM latest
)
SELECT run_id, member_pos, CAST(expected_start AS INTEGER) AS expected_start, CAST(start_at AS INTEGER) AS start_at,
       CASE WHEN start_at > expected_start THEN 'gap' ELSE 'overlap' END AS kind,
       CAST(abs(start_at - expected_start) AS INTEGER) AS count
FROM ordered
WHERE start_at <> expected_start
"""

SEARCH_COMPLETENESS_SQL = """
WITH landed AS (
    SELECT DISTINCT ON (run_id, member_pos, start_at, fetched_at)
           run_id, member_pos, member, start_at, fetched_at, error, body
    FROM search_pages
), flagged AS (
    SELECT *, error IS NULL AND coalesce(json_valid(body), false) AS valid FROM landed
), typed AS (
    SELECT *, coalesce(valid AND json_type(CAST(CASE WHEN valid THEN body END AS JSON)) = 'OBJECT'
              AND json_type(CAST(CASE WHEN valid THEN body END AS JSON), '$.issues') = 'ARRAY', false) AS readable
    FROM flagged
), facts AS (
    SELECT run_id, member_pos, member, start_at, fetched_at, readable,
           CASE WHEN readable THEN json_array_length(CAST(body AS JSON), '$.issues') END AS n_issues,
           CASE WHEN readable THEN TRY_CAST(CAST(body AS JSON) ->> '$.total' AS BIGINT) END AS total,
           CASE WHEN error IS NOT NULL THEN 'fetch_error'
                WHEN NOT readable THEN 'bad_page'
                WHEN json_array_length(CAST(body AS JSON), '$.issues') = 0 THEN 'empty_page'
                ELSE 'open' END AS status
    FROM typed
), ends AS (
    SELECT run_id, member_pos,
           arg_max(member, (start_at, fetched_at)) AS member,
           arg_max(status, (start_at, fetched_at)) AS end_reason
    FROM facts GROUP BY run_id, member_pos
), first_readable AS (
    SELECT run_id, member_pos, arg_min(total, (start_at, fetched_at)) AS reported_total
    FROM facts WHERE readable GROUP BY run_id, member_pos
), returned AS (
    SELECT run_id, member_pos, sum(n_issues) AS returned FROM (
        SELECT run_id, member_pos, start_at, arg_max(n_issues, fetched_at) AS n_issues
        FROM facts WHERE readable GROUP BY run_id, member_pos, start_at
    ) GROUP BY run_id, member_pos
)
SELECT e.run_id, e.member_pos, e.member, e.end_reason,
       CAST(coalesce(r.returned, 0) AS BIGINT) AS returned,
       f.reported_total,
       f.reported_total - coalesce(r.returned, 0) AS missing
FROM ends e
LEFT JOIN first_readable f ON f.run_id = e.run_id AND f.member_pos = e.member_pos
LEFT JOIN returned r ON r.run_id = e.run_id AND r.member_pos = e.member_pos
"""
