"""Every job of the library as a function of (spark, input folder, parameters) -> DataFrame.

The input folder holds the stored tables described in `ticketlake.plans.inputs`.  Jobs that
write (syncs, landing) write under the session's shared work folder
(spark.checkpoint.dir) and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.operators import chats, graph, history, merge, pages, people, reports, search
from ticketlake.operators.issues import landed_elements
from ticketlake.plans.inputs import SyncInputs, first_team
from ticketlake.plans.sync import SyncTargets, rejects, sync
from ticketlake.schemas import ARRIVAL, TICKET_COLUMNS
from ticketlake.sinks.landing import land_pages, read_landing
from ticketlake.sinks.versioned import scratch_path
from ticketlake.sources import recorded
from ticketlake.sources.tables import read_landed_pages, read_table, table_path

ROW_COLUMNS = [*ARRIVAL, *TICKET_COLUMNS]


# ---------------------------------------------------------------- landed pages to ticket rows

def unnest_search_pages(spark: SparkSession, root: str) -> DataFrame:
    """One row per issue of every readable landed response, with its page and position."""
    el = SyncInputs(spark, root).elements(raw="all")
    return el.select("run_id", "member_pos", "member", "start_at", "pos", "issue_key", F.col("raw").alias("issue"))


def validate_issues(spark: SparkSession, root: str) -> DataFrame:
    """Every issue element with its verdict: null when accepted, else the first reject reason."""
    el = SyncInputs(spark, root).elements(raw="none")
    return el.select("run_id", "member_pos", "start_at", "pos", "issue_key", "reject_reason")


def select_requested_fields(spark: SparkSession, root: str) -> DataFrame:
    return SyncInputs(spark, root).accepted.drop("member")


def flatten_issues(spark: SparkSession, root: str) -> DataFrame:
    from ticketlake.operators.issues import flatten

    return flatten(SyncInputs(spark, root).all_elements).drop("member")


def ticket_rows(spark: SparkSession, root: str) -> DataFrame:
    return SyncInputs(spark, root).rows.select(*ROW_COLUMNS)


def unpivot_ticket_people(spark: SparkSession, root: str) -> DataFrame:
    return SyncInputs(spark, root).people


def distinct_employee_pairs(spark: SparkSession, root: str) -> DataFrame:
    from ticketlake.operators.issues import distinct_pairs

    return distinct_pairs(SyncInputs(spark, root).people)


def collapse_ticket_batch(spark: SparkSession, root: str) -> DataFrame:
    return SyncInputs(spark, root).collapsed


# ---------------------------------------------------------------- search

def _team_members(inp: SyncInputs, team: str | None) -> DataFrame:
    t = team if team is not None else first_team(inp.members)
    return inp.members.where(F.col("team") == F.lit(t))


def filter_created_since(spark: SparkSession, root: str, since: str = search.DEFAULT_SINCE) -> DataFrame:
    return search.filter_created_since(SyncInputs(spark, root).rows, since).select(*ROW_COLUMNS)


def filter_member(spark: SparkSession, root: str, team: str | None = None) -> DataFrame:
    inp = SyncInputs(spark, root)
    return search.filter_members(inp.rows, _team_members(inp, team)).select(*ROW_COLUMNS)


def filter_search_predicate(
    spark: SparkSession, root: str,
    predicate: str = "ticket_status <> 'Done' AND created_date >= DATE'2021-01-01' AND labels IS NOT NULL",
) -> DataFrame:
    """Ticket rows matching a caller-supplied predicate (SQL expression text over the row)."""
    return search.filter_search(SyncInputs(spark, root).rows, predicate).select(*ROW_COLUMNS)


def member_ticket_fanout(spark: SparkSession, root: str) -> DataFrame:
    inp = SyncInputs(spark, root)
    return search.member_ticket_fanout(inp.collapsed, inp.members)


def team_ticket_search(spark: SparkSession, root: str, team: str | None = None,
                       since: str = search.DEFAULT_SINCE) -> DataFrame:
    """Tickets a team's members reported or are assigned, created on or after `since`."""
    inp = SyncInputs(spark, root)
    return search.team_ticket_search(inp.rows, _team_members(inp, team), since)


def build_search_requests(spark: SparkSession, root: str) -> DataFrame:
    inp = SyncInputs(spark, root)
    return search.build_search_requests(inp.runs, inp.members)


def server_filter_disagreements(spark: SparkSession, root: str) -> DataFrame:
    inp = SyncInputs(spark, root)
    return reports.server_filter_disagreements(inp.rows, inp.runs)


# ---------------------------------------------------------------- landed page health

def search_completeness(spark: SparkSession, root: str) -> DataFrame:
    return pages.search_completeness(SyncInputs(spark, root).facts)


def paging_gaps(spark: SparkSession, root: str) -> DataFrame:
    return pages.paging_gaps(SyncInputs(spark, root).facts)


def retry_plan(spark: SparkSession, root: str) -> DataFrame:
    inp = SyncInputs(spark, root)
    return pages.retry_plan(inp.facts, inp.runs)


def duplicate_landed_pages(spark: SparkSession, root: str) -> DataFrame:
    return pages.duplicate_landed_pages(SyncInputs(spark, root).pages)


def late_landed_pages(spark: SparkSession, root: str) -> DataFrame:
    inp = SyncInputs(spark, root)
    return pages.late_landed_pages(inp.facts, inp.runs)


def run_timings(spark: SparkSession, root: str) -> DataFrame:
    inp = SyncInputs(spark, root)
    return pages.run_timings(inp.facts, inp.runs)


def sync_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Run the batch sync into a fresh folder and return the written quarantine table."""
    targets, _ = _sync_into_scratch(spark, SyncInputs(spark, root), "sync")
    return targets.reject_table()


def reject_reason_counts(spark: SparkSession, root: str) -> DataFrame:
    inp = SyncInputs(spark, root)
    failed = inp.facts.where(F.col("status").isin("fetch_error", "bad_page"))
    pages = failed.select(F.col("status").alias("reject_reason"), "run_id", F.lit(None).cast("string").alias("issue_key"))
    issues = inp.all_elements.where(F.col("reject_reason").isNotNull()).select("reject_reason", "run_id", "issue_key")
    return pages.unionByName(issues).groupBy("reject_reason").agg(
        F.count(F.lit(1)).alias("rejects"),
        F.count_distinct("run_id").alias("runs"),
        F.count_distinct("issue_key").alias("tickets"),
    )


def sync_run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Run the batch sync and report its searches.  The rows it wrote to each table are kept beside
    them, see `SyncTargets.written_rows`."""
    inp = SyncInputs(spark, root)
    _sync_into_scratch(spark, inp, "sync")
    return pages.run_summary(inp.facts, inp.all_elements)


def flow_compatible_ticket_rows(spark: SparkSession, root: str) -> DataFrame:
    """Ticket rows each search would have loaded had it stopped at its first failure.

    The failure point of a search is the least (offset, fetch time, position) among its error
    rows, bad pages and rejected elements; it is found by one aggregate per search and joined
    back, so no search's rows are gathered in one place."""
    inp = SyncInputs(spark, root)
    k = ["run_id", "member_pos"]
    point = F.struct("start_at", "fetched_at", "pos")
    page_fail = inp.facts.where(F.col("status").isin("fetch_error", "bad_page")).select(
        *k, F.struct("start_at", "fetched_at", F.lit(-1).alias("pos")).alias("p")
    )
    issue_fail = inp.all_elements.where(F.col("reject_reason").isNotNull()).select(*k, point.alias("p"))
    fail = page_fail.unionByName(issue_fail).groupBy(*k).agg(F.min("p").alias("fail"))
    acc = inp.all_elements.where(F.col("reject_reason").isNull()).select(*k, "start_at", "fetched_at", "pos")
    kept = acc.join(fail, k, "left").where(
        F.col("fail").isNull() | (F.struct("start_at", "fetched_at", "pos") < F.col("fail"))
    ).select(*k, "start_at", "pos")
    return inp.rows.join(kept, ARRIVAL, "left_semi").select(*ROW_COLUMNS)


# ---------------------------------------------------------------- merges and the synced tables

def new_employees(spark: SparkSession, root: str) -> DataFrame:
    inp = SyncInputs(spark, root)
    return merge.new_employees(inp.employee_store, inp.people)


def upsert_outcomes(spark: SparkSession, root: str) -> DataFrame:
    inp = SyncInputs(spark, root)
    return merge.upsert_outcomes(inp.ticket_store, inp.collapsed)


def upsert_column_changes(spark: SparkSession, root: str) -> DataFrame:
    inp = SyncInputs(spark, root)
    return merge.upsert_column_changes(inp.ticket_store, inp.collapsed)


def kept_column_conflicts(spark: SparkSession, root: str) -> DataFrame:
    inp = SyncInputs(spark, root)
    return merge.kept_column_conflicts(inp.ticket_store, inp.rows)


def employee_name_conflicts(spark: SparkSession, root: str) -> DataFrame:
    inp = SyncInputs(spark, root)
    return history.employee_name_conflicts(inp.employee_store, inp.people)


def new_employee_name_choices(spark: SparkSession, root: str) -> DataFrame:
    inp = SyncInputs(spark, root)
    return history.new_employee_name_choices(inp.employee_store, inp.people)


def _sync_into_scratch(spark: SparkSession, inp: SyncInputs, name: str, strict: bool = False):
    targets = SyncTargets(spark, scratch_path(spark, name))
    result = sync(
        spark, inp.pages, inp.runs, inp.ticket_store, inp.employee_store, targets, version=0,
        strict=strict, allow_unassigned=inp.allow_unassigned,
    )
    return targets, result


def sync_ticket_table(spark: SparkSession, root: str) -> DataFrame:
    """Run the batch sync into a fresh folder and return the written ticket table."""
    targets, _ = _sync_into_scratch(spark, SyncInputs(spark, root), "sync")
    return targets.ticket_table()


def sync_employee_table(spark: SparkSession, root: str) -> DataFrame:
    targets, _ = _sync_into_scratch(spark, SyncInputs(spark, root), "sync")
    return targets.employee_table()


def sync_allow_unassigned(spark: SparkSession, root: str) -> DataFrame:
    targets, _ = _sync_into_scratch(spark, SyncInputs(spark, root, allow_unassigned=True), "sync-unassigned")
    return targets.ticket_table()


def sync_strict_gate(spark: SparkSession, root: str) -> DataFrame:
    """Strict sync: one row saying whether it loaded, how many rejects it found, rows written."""
    targets, result = _sync_into_scratch(spark, SyncInputs(spark, root), "sync-strict", strict=True)
    written = result.rows_written.get("ticket") or 0
    return spark.createDataFrame(
        [(result.loaded, int(result.rejects), int(written if result.loaded else 0))],
        "loaded BOOLEAN, rejects BIGINT, tickets_written BIGINT",
    )


def sync_load_report(spark: SparkSession, root: str) -> DataFrame:
    """What each run loads into each table, were the runs loaded one after another."""
    inp = SyncInputs(spark, root)
    bad = rejects(landed_elements(inp.pages, inp.runs)).select("run_id", F.struct("member_pos", "start_at", "fetched_at", "pos").alias("id"))
    return reports.load_report(inp.runs, {
        "employee": (
            inp.people.select("run_id", F.col("employee_id").alias("id")).where("id IS NOT NULL"),
            inp.employee_store.select(F.col("employee_id").alias("id")),
        ),
        "ticket": (
            inp.rows.select("run_id", F.col("ticket_id").alias("id")), inp.ticket_store.select(F.col("ticket_id").alias("id"))
        ),
        "rejects": (bad.select("run_id", F.struct("run_id", "id").alias("id")), None),
    })


def ticket_table_as_of_run(spark: SparkSession, root: str, cut: int | None = None) -> DataFrame:
    """The ticket table after loading only runs up to `cut` (default: the median run id)."""
    inp = SyncInputs(spark, root)
    c = cut if cut is not None else median_run(inp)
    return SyncInputs(spark, root, max_run_id=c).ticket_table


def median_run(inp: SyncInputs) -> int:
    return int(inp.runs.agg(F.percentile_approx("run_id", 0.5)).first()[0])


def incremental_sync_from_run(spark: SparkSession, root: str, cut: int | None = None) -> DataFrame:
    """Sync runs up to `cut`, write it; then sync only later runs onto that written version."""
    base = SyncInputs(spark, root)
    c = cut if cut is not None else median_run(base)
    targets = SyncTargets(spark, scratch_path(spark, "incremental"))
    first = SyncInputs(spark, root, max_run_id=c)
    sync(spark, first.pages, first.runs, first.ticket_store, first.employee_store, targets, version=0)
    later = SyncInputs(spark, root, min_run_id=c)
    sync(spark, later.pages, later.runs, targets.ticket_table(0), targets.employee_table(0), targets, version=1)
    return targets.ticket_table(1)


# ---------------------------------------------------------------- history

def latest_run_snapshot(spark: SparkSession, root: str) -> DataFrame:
    inp = SyncInputs(spark, root)
    return history.latest_run_snapshot(inp.rows, inp.runs)


def ticket_state_history(spark: SparkSession, root: str) -> DataFrame:
    return history.ticket_state_history(SyncInputs(spark, root).rows)


def status_transitions(spark: SparkSession, root: str) -> DataFrame:
    return history.status_transitions(SyncInputs(spark, root).rows)


def batch_duplicate_tickets(spark: SparkSession, root: str) -> DataFrame:
    return history.batch_duplicate_tickets(SyncInputs(spark, root).rows)


def project_names(spark: SparkSession, root: str) -> DataFrame:
    return history.project_names(SyncInputs(spark, root).accepted)


def employee_name_history(spark: SparkSession, root: str) -> DataFrame:
    return history.employee_name_history(SyncInputs(spark, root).people)


def dropped_from_search(spark: SparkSession, root: str) -> DataFrame:
    inp = SyncInputs(spark, root)
    summary = pages.run_summary(inp.facts, inp.all_elements)
    return history.dropped_from_search(inp.ticket_table, inp.all_elements, inp.runs, summary)


# ---------------------------------------------------------------- reports on the synced tables

def open_tickets_per_member(spark: SparkSession, root: str) -> DataFrame:
    inp = SyncInputs(spark, root)
    return reports.open_tickets_per_member(inp.ticket_table, inp.members)


def resolution_days_by_project(spark: SparkSession, root: str) -> DataFrame:
    return reports.resolution_days_by_project(SyncInputs(spark, root).ticket_table)


def approx_resolution_days_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_resolution_days_quantiles(SyncInputs(spark, root).ticket_table)


def label_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.label_counts(SyncInputs(spark, root).ticket_table)


def problem_type_by_project(spark: SparkSession, root: str) -> DataFrame:
    return reports.problem_type_by_project(SyncInputs(spark, root).ticket_table)


def bug_link_edges(spark: SparkSession, root: str) -> DataFrame:
    return reports.bug_link_edges(SyncInputs(spark, root).ticket_table)


def bug_link_reachability(spark: SparkSession, root: str) -> DataFrame:
    edges = reports.bug_link_edges(SyncInputs(spark, root).ticket_table)
    return graph.reachability(spark, edges)


def bug_families(spark: SparkSession, root: str) -> DataFrame:
    return graph.families(reports.bug_link_edges(SyncInputs(spark, root).ticket_table))


def overdue_unresolved(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Overdue unresolved tickets on `as_of` (default: the day the latest run started)."""
    inp = SyncInputs(spark, root)
    day = as_of if as_of is not None else str(inp.runs.agg(F.to_date(F.max("started_at"))).first()[0])
    return reports.overdue_unresolved(inp.ticket_table, day)


def orphan_people_refs(spark: SparkSession, root: str) -> DataFrame:
    inp = SyncInputs(spark, root)
    return reports.orphan_people_refs(inp.ticket_table, inp.employee_table)


def approx_distinct_tickets_per_member(spark: SparkSession, root: str) -> DataFrame:
    inp = SyncInputs(spark, root)
    return reports.approx_distinct_tickets_per_member(inp.accepted, inp.facts)


def label_variants(spark: SparkSession, root: str) -> DataFrame:
    return reports.label_variants(SyncInputs(spark, root).accepted)


def link_type_variants(spark: SparkSession, root: str) -> DataFrame:
    return reports.link_type_variants(SyncInputs(spark, root).accepted)


def backlog_by_month(spark: SparkSession, root: str) -> DataFrame:
    return reports.backlog_by_month(SyncInputs(spark, root).ticket_table)


def utc_shifted_dates(spark: SparkSession, root: str) -> DataFrame:
    return reports.utc_shifted_dates(SyncInputs(spark, root).accepted)


def due_date_states(spark: SparkSession, root: str) -> DataFrame:
    inp = SyncInputs(spark, root)
    return history.due_date_states(inp.ticket_table, inp.rows, inp.runs)


def time_in_status(spark: SparkSession, root: str) -> DataFrame:
    inp = SyncInputs(spark, root)
    return history.time_in_status(inp.rows, inp.runs)


def bug_link_rings(spark: SparkSession, root: str) -> DataFrame:
    return graph.rings(reports.bug_link_edges(SyncInputs(spark, root).ticket_table))


def duplicate_people(spark: SparkSession, root: str) -> DataFrame:
    return people.duplicate_people(SyncInputs(spark, root).employee_table)


def labels_used_together(spark: SparkSession, root: str, min_share: float = 0.0001) -> DataFrame:
    return reports.labels_used_together(SyncInputs(spark, root).ticket_table, min_share)


def ticket_report(spark: SparkSession, root: str) -> DataFrame:
    inp = SyncInputs(spark, root)
    return people.ticket_report(inp.ticket_table, inp.employee_table, inp.members)


def chat_turn_repairs(spark: SparkSession, root: str) -> DataFrame:
    return chats.chat_turn_repairs(read_table(spark, root, "chat_turns"))


# ---------------------------------------------------------------- landing and the streaming sync

def land_search_pages(spark: SparkSession, root: str) -> DataFrame:
    """Land the given pages into a fresh landing area, partitioned by run, and read it back."""
    landing = scratch_path(spark, "landing")
    pages = SyncInputs(spark, root).pages
    land_pages(spark, pages, landing)
    land_pages(spark, pages.where(F.col("run_id") == pages.agg(F.max("run_id")).first()[0]), landing)  # a replay adds nothing
    return read_landing(spark, landing)


def _sync_landed(spark: SparkSession, landing: str, runs: DataFrame, inp: SyncInputs) -> SyncTargets:
    """Merge a landing into the stored tables and write them."""
    targets = SyncTargets(spark, scratch_path(spark, "sync-landed"))
    sync(spark, read_landing(spark, landing), runs, inp.ticket_store, inp.employee_store, targets, version=0)
    return targets


def sync_from_tracker(spark: SparkSession, root: str) -> DataFrame:
    """Search every project anew as its latest run did, land the answers and load them.

    The answers are recorded ones, in place of a live tracker."""
    inp = SyncInputs(spark, root)
    repeated = ["team", "since_date", "page_size", "problem_field"]
    latest = inp.runs.groupBy("project_key").agg(F.max_by(F.struct(*repeated), "run_id").alias("run"))
    last_id = inp.runs.agg(F.coalesce(F.max("run_id"), F.lit(0))).first()[0]
    work = scratch_path(spark, "tracker-sync")
    # Sorted rows get ascending ids without meeting in one task; written, the ids stay as they are.
    latest.orderBy("project_key").select(
        (F.monotonically_increasing_id() + F.lit(last_id + 1)).alias("run_id"), "project_key", "run.*"
    ).write.parquet(f"{work}/runs")
    runs = spark.read.parquet(f"{work}/runs")
    requests = search.build_search_requests(runs, inp.members)
    answers = recorded.follow_searches(requests, read_table(spark, root, "tracker_responses"))
    land_pages(spark, recorded.as_landed(answers), f"{work}/landing", folder_per_run=False)
    return _sync_landed(spark, f"{work}/landing", runs, inp).ticket_table()


def refetch_failed_searches(spark: SparkSession, root: str) -> DataFrame:
    """Send failed and skipped page requests again, land the answers beside the earlier pages, load
    them, and return the requests sent with their answers."""
    inp = SyncInputs(spark, root)
    work = scratch_path(spark, "refetch")
    # Several reports read these few columns; written, they take one parse of the landed bodies.
    inp.facts.write.parquet(f"{work}/facts")
    facts = spark.read.parquet(f"{work}/facts")
    requests = search.requests_to_repeat(pages.retry_plan(facts, inp.runs), pages.paging_gaps(facts), inp.runs)
    recorded.follow_searches(requests, read_table(spark, root, "tracker_responses")).write.parquet(f"{work}/answers")
    answers = spark.read.parquet(f"{work}/answers")
    land_pages(spark, inp.pages, f"{work}/landing", folder_per_run=False)
    land_pages(spark, recorded.as_landed(answers), f"{work}/landing", folder_per_run=False)
    _sync_landed(spark, f"{work}/landing", inp.runs, inp)
    return answers


def streaming_sync(spark: SparkSession, root: str, max_files_per_trigger: int | None = None,
                   tables: tuple[str, ...] = ("search_pages",)):
    """Land the pages of each table in turn and run the streaming sync, restarted from its checkpoint
    each time, until it has merged them; returns the sync whose tables are then read."""
    from ticketlake.streaming.sync_stream import StreamingSync, run_available

    inp = SyncInputs(spark, root)
    work = scratch_path(spark, "stream")
    s = StreamingSync(spark, inp.runs, inp.ticket_store, inp.employee_store, f"{work}/state")
    for table in tables:
        land_pages(spark, read_landed_pages(spark, table_path(root, table)), f"{work}/landing", folder_per_run=False)
        run_available(s, f"{work}/landing", max_files_per_trigger)
    return s


def stream_ticket_table(spark: SparkSession, root: str) -> DataFrame:
    return streaming_sync(spark, root).ticket_table()


def stream_employee_table(spark: SparkSession, root: str) -> DataFrame:
    return streaming_sync(spark, root).employee_table()


def stream_rejects(spark: SparkSession, root: str) -> DataFrame:
    return streaming_sync(spark, root).reject_table()


def stream_landing_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per micro-batch: how long its landed pages waited until the ticket table held them."""
    return streaming_sync(spark, root).landing_lag()


def apply_refetched_pages(spark: SparkSession, root: str) -> DataFrame:
    """The synced ticket table after pages it was loaded from were fetched again."""
    return streaming_sync(spark, root, tables=("search_pages", "refetched_pages")).ticket_table()


def stream_run_summary(spark: SparkSession, root: str) -> DataFrame:
    return streaming_sync(spark, root).run_summary()
