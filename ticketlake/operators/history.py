"""Ticket and people history across sync runs, rebuilt from the landed ticket rows.

Every report first reduces rows to one per (ticket, run) or (id, name) with partial aggregates,
so the later windows and joins see compact per-key summaries, never raw landed rows.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlake.functions.columns import values_differ
from ticketlake.operators.merge import arrival
from ticketlake.schemas import KEPT_COLUMNS, OVERWRITTEN_COLUMNS

STATE_COLUMNS = OVERWRITTEN_COLUMNS


def run_states(rows: DataFrame) -> DataFrame:
    """A ticket's state in each run: its last row of that run by arrival order."""
    return rows.groupBy("ticket_id", "run_id").agg(
        F.max_by(F.struct(*STATE_COLUMNS), arrival()).alias("st")
    )


def _with_previous(states: DataFrame) -> DataFrame:
    w = Window.partitionBy("ticket_id").orderBy("run_id")
    return states.select("ticket_id", "run_id", "st", F.lag("st").over(w).alias("prev"))


def ticket_state_history(rows: DataFrame) -> DataFrame:
    """One row per ticket and run whose state differs from its previous run with a state, and
    per ticket's first run.  changed names the differing columns in table order (null first)."""
    x = _with_previous(run_states(rows))
    diffs = F.filter(
        F.array(
            *[F.when(values_differ(F.col("st")[c], F.col("prev")[c]), F.lit(c)) for c in STATE_COLUMNS]
        ),
        lambda n: n.isNotNull(),
    )
    x = x.select("*", F.when(F.col("prev").isNotNull(), diffs).alias("changed"))
    return x.where(F.col("prev").isNull() | (F.size("changed") > 0)).select(
        "ticket_id",
        "run_id",
        F.col("st.ticket_status").alias("ticket_status"),
        F.col("st.assignee").alias("assignee"),
        F.col("st.resolution").alias("resolution"),
        F.col("st.updated_date").alias("updated_date"),
        "changed",
    )


def status_transitions(rows: DataFrame) -> DataFrame:
    """Counts of status changes between consecutive runs in which a ticket has a state."""
    x = _with_previous(run_states(rows)).where(F.col("prev").isNotNull())
    x = x.select(
        "ticket_id",
        F.col("prev.ticket_status").alias("from_status"),
        F.col("st.ticket_status").alias("to_status"),
    ).where(values_differ(F.col("from_status"), F.col("to_status")))
    return x.groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct("ticket_id").alias("tickets")
    )


def latest_runs(runs: DataFrame) -> DataFrame:
    """The run with the greatest run_id of each project_key."""
    return runs.groupBy("project_key").agg(F.max("run_id").alias("run_id"))


def latest_run_snapshot(rows: DataFrame, runs: DataFrame) -> DataFrame:
    """Each project's tickets as its most recent run returned them, collapsed within that run."""
    latest = latest_runs(runs)
    kept = rows.join(latest.select("run_id"), "run_id", "left_semi")
    snap = kept.groupBy("run_id", "ticket_id").agg(
        F.max_by(
            F.struct("ticket_status", "assignee", "reporter", "resolution", "updated_date"), arrival()
        ).alias("o")
    )
    return snap.join(latest, "run_id").select(
        "project_key", "run_id", "ticket_id", "o.ticket_status", "o.assignee", "o.reporter", "o.resolution",
        "o.updated_date",
    )


def batch_duplicate_tickets(rows: DataFrame) -> DataFrame:
    """Tickets carried by more than one batch row, and whether those copies disagree.

    Copies agree exactly when the smallest and greatest row structs are equal, so disagreement is
    decided with min and max, which fold partially per (ticket, run, member position) first."""
    over = F.struct(*OVERWRITTEN_COLUMNS)
    kept = F.struct(*KEPT_COLUMNS)
    per_search = rows.groupBy("ticket_id", "run_id", "member_pos").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(over).alias("o_min"),
        F.max(over).alias("o_max"),
        F.min(kept).alias("k_min"),
        F.max(kept).alias("k_max"),
    )
    t = per_search.groupBy("ticket_id").agg(
        F.sum("n").alias("rows"),
        F.count_distinct("run_id").alias("runs"),
        F.count(F.lit(1)).alias("searches"),
        F.min("o_min").alias("o_min"),
        F.max("o_max").alias("o_max"),
        F.min("k_min").alias("k_min"),
        F.max("k_max").alias("k_max"),
    )
    return t.where(F.col("rows") > 1).select(
        "ticket_id",
        F.col("rows").cast("bigint").alias("rows"),
        F.col("runs").cast("bigint").alias("runs"),
        F.col("searches").cast("bigint").alias("searches"),
        values_differ(F.col("o_min"), F.col("o_max")).alias("disagree"),
        values_differ(F.col("k_min"), F.col("k_max")).alias("kept_disagree"),
    )


def project_names(elements: DataFrame) -> DataFrame:
    """Every (project key, project name) pair seen on accepted issues, with when and how often."""
    return elements.groupBy(
        F.col("project.key").alias("project_key"), F.col("project.name").alias("project_name")
    ).agg(
        F.min("run_id").alias("first_run_id"),
        F.max("run_id").alias("last_run_id"),
        F.count_distinct("key").alias("tickets"),
    )


def employee_name_history(people: DataFrame) -> DataFrame:
    """Every (employee id, display name) pair seen, with its first and last run and its count."""
    return people.groupBy("employee_id", "employee_name").agg(
        F.min("run_id").alias("first_run_id"),
        F.max("run_id").alias("last_run_id"),
        F.count(F.lit(1)).alias("occurrences"),
    )


def employee_name_conflicts(store: DataFrame, people: DataFrame) -> DataFrame:
    """Incoming names of stored employees that differ from the stored name, which is kept."""
    names = employee_name_history(people).select(
        "employee_id", F.col("employee_name").alias("incoming_name"), "occurrences", "last_run_id"
    )
    stored = store.select("employee_id", F.col("employee_name").alias("stored_name"))
    return (
        names.join(stored, "employee_id")
        .where(values_differ(F.col("incoming_name"), F.col("stored_name")))
        .select("employee_id", "stored_name", "incoming_name", "occurrences", "last_run_id")
    )


def new_employee_name_choices(store: DataFrame, people: DataFrame) -> DataFrame:
    """New ids arriving with several names: each name, its count, and whether the load picks it."""
    names = (
        people.where(F.col("employee_id").isNotNull())
        .groupBy("employee_id", F.col("employee_name").alias("incoming_name"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .join(store.select("employee_id"), "employee_id", "left_anti")
    )
    w = Window.partitionBy("employee_id")
    x = names.select(
        "*",
        F.count(F.lit(1)).over(w).alias("names"),
        F.min("incoming_name").over(w).alias("pick"),
    )
    return x.where(F.col("names") > 1).select(
        "employee_id",
        "incoming_name",
        F.coalesce(F.col("incoming_name") == F.col("pick"), F.lit(False)).alias("chosen"),
        "occurrences",
    )


def ticket_project_key(ticket_id):
    """The project key of a ticket id: its text before the last hyphen."""
    return F.regexp_extract(ticket_id, r"^(.*)-[^-]*$", 1)


def dropped_from_search(table: DataFrame, elements: DataFrame, runs: DataFrame, summary: DataFrame) -> DataFrame:
    """Synced tickets that their project's latest run did not return at all.

    `elements` are all issue elements (accepted or not) with issue_key; `summary` is the per
    search run summary, whose complete flags decide latest_run_complete."""
    latest = latest_runs(runs).withColumnRenamed("run_id", "latest_run_id")
    t = table.select("ticket_id", ticket_project_key(F.col("ticket_id")).alias("project_key")).join(
        latest, "project_key"
    )
    keys = elements.where(F.col("issue_key").isNotNull()).groupBy("issue_key", "run_id").agg(F.lit(1).alias("_"))
    returned_latest = keys.select(F.col("issue_key").alias("ticket_id"), F.col("run_id").alias("latest_run_id"))
    last_seen = keys.groupBy(F.col("issue_key").alias("ticket_id")).agg(F.max("run_id").alias("last_seen_run_id"))
    complete = summary.groupBy(F.col("run_id").alias("latest_run_id")).agg(
        F.bool_and("complete").alias("latest_run_complete")
    )
    return (
        t.join(returned_latest, ["ticket_id", "latest_run_id"], "left_anti")
        .join(last_seen, "ticket_id", "left")
        .join(complete, "latest_run_id", "left")
        .select(
            "ticket_id",
            "latest_run_id",
            "last_seen_run_id",
            F.coalesce(F.col("latest_run_complete"), F.lit(True)).alias("latest_run_complete"),
        )
    )


def utc_day(instant):
    """The UTC date of an instant, whatever the session's time zone."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds(instant) / 86_400).cast("int"))


def due_date_states(table: DataFrame, rows: DataFrame, runs: DataFrame) -> DataFrame:
    """The state each ticket of `table` had when it was due: that of the last run started by then.

    Only the latest such run of a ticket is kept while its states are added up, so an often returned
    ticket makes no large group."""
    due = table.where(F.col("due_date").isNotNull()).select("ticket_id", "due_date")
    states = run_states(rows).join(runs.select("run_id", "started_at"), "run_id")
    in_time = states.join(due, "ticket_id").where(utc_day(F.col("started_at")) <= F.col("due_date"))
    last = in_time.groupBy("ticket_id").agg(F.max_by(
        F.struct("run_id", F.col("started_at").alias("seen_at"), "st.ticket_status", "st.assignee", "st.resolution"),
        F.struct("started_at", "run_id"),
    ).alias("last"))
    return due.join(last, "ticket_id", "left").select("ticket_id", "due_date", "last.*")


def time_in_status(rows: DataFrame, runs: DataFrame) -> DataFrame:
    """Per project and status: how many stays in it have ended, how long they took, and how many go on.

    A stay lasts from the run that first shows the status to the first later run that shows another."""
    ticket = Window.partitionBy("ticket_id").orderBy("started_at", "run_id")
    seen = run_states(rows).join(runs.select("run_id", "project_key", "started_at"), "run_id").select(
        "ticket_id", "run_id", "project_key", "started_at", F.struct("st.ticket_status").alias("status")
    )
    begun = seen.withColumn("before", F.lag("status").over(ticket)).where(~F.col("status").eqNullSafe(F.col("before")))
    end = F.lead("started_at").over(ticket)
    days = (F.unix_micros(end) - F.unix_micros("started_at")) / 86_400_000_000
    stays = begun.select("project_key", "status.ticket_status", days.alias("days"))
    return stays.groupBy("project_key", "ticket_status").agg(
        F.count("days").alias("ended"), F.avg("days").alias("mean_days"), F.max("days").alias("max_days"),
        F.count_if(F.col("days").isNull()).alias("ongoing"),
    )
