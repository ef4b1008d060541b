"""Reports over the synced ticket and employee tables and over accepted issues.

No join is broadcast by hint: Spark broadcasts a side only when its measured size is under
spark.sql.autoBroadcastJoinThreshold (member lists of a few dozen entries always are) and otherwise
plans a sort-merge join; adaptive execution re-plans on the sizes it observes.
"""

from functools import reduce

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlake.functions.columns import date_prefix, strip_space
from ticketlake.operators.issues import PEOPLE
from ticketlake.schemas import BUG_LINK_TYPE, DEFAULT_RESOLUTION
from ticketlake.sinks.versioned import scratch_path


def unresolved(resolution: Column, default: str = DEFAULT_RESOLUTION) -> Column:
    return F.coalesce(resolution == F.lit(default), F.lit(False))


def open_tickets_per_member(table: DataFrame, members: DataFrame) -> DataFrame:
    """Per member entry: unresolved tickets assigned, reported, and either; zero counts kept.

    Each ticket emits its distinct people once with two role flags, tickets of non-members are
    dropped by a semi join against the member list, and the counts are summed."""
    ids = members.select(F.col("member").alias("person")).distinct()
    roles = table.where(unresolved(F.col("resolution"))).select(
        F.explode(
            F.array_distinct(
                F.filter(F.array(F.col("assignee"), F.col("reporter")), lambda p: p.isNotNull())
            )
        ).alias("person"),
        "assignee",
        "reporter",
    )
    counts = (
        roles.join(ids, "person", "left_semi")
        .groupBy("person")
        .agg(
            F.sum((F.col("assignee") == F.col("person")).cast("long")).alias("assigned"),
            F.sum(F.coalesce(F.col("reporter") == F.col("person"), F.lit(False)).cast("long")).alias("reported"),
            F.count(F.lit(1)).alias("either"),
        )
    )
    return (
        members.select("team", "member_pos", "member")
        .join(counts, F.col("member") == F.col("person"), "left")
        .select(
            "team",
            "member_pos",
            "member",
            *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("assigned", "reported", "either")],
        )
    )


def resolution_days(table: DataFrame) -> DataFrame:
    return table.where(F.col("resolved_date").isNotNull()).select(
        "project", F.datediff("resolved_date", "created_date").alias("days")
    )


def resolution_days_by_project(table: DataFrame) -> DataFrame:
    return resolution_days(table).groupBy("project").agg(
        F.count(F.lit(1)).alias("resolved"),
        F.avg("days").alias("mean_days"),
        F.min("days").cast("int").alias("min_days"),
        F.max("days").cast("int").alias("max_days"),
    )


def approx_resolution_days_quantiles(table: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of resolution days per project from a mergeable sketch.

    percentile_approx keeps a bounded-size summary per group and merges partial summaries, so
    the cost does not grow with the group's size; with accuracy 10000 the rank error is at most
    1/10000 of the group size."""
    q = F.percentile_approx("days", [0.5, 0.9], accuracy)
    return (
        resolution_days(table)
        .groupBy("project")
        .agg(F.count(F.lit(1)).alias("resolved"), q.alias("q"))
        .select("project", "resolved", F.col("q")[0].cast("int").alias("p50_days"), F.col("q")[1].cast("int").alias("p90_days"))
    )


def label_counts(table: DataFrame) -> DataFrame:
    """Tickets carrying each exact label, and its appearances including repeats."""
    per_ticket = (
        table.select("ticket_id", F.explode("labels").alias("label"))
        .groupBy("label", "ticket_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_ticket.groupBy("label").agg(
        F.count(F.lit(1)).alias("tickets"), F.sum("n").cast("bigint").alias("occurrences")
    )


def problem_type_by_project(table: DataFrame) -> DataFrame:
    return table.groupBy("project", "problem_type").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.sum(unresolved(F.col("resolution")).cast("long")).alias("unresolved"),
    )


def bug_link_edges(table: DataFrame) -> DataFrame:
    """Stored bug-of links as counted edges, with targets marked known when they are tickets."""
    edges = (
        table.select("ticket_id", F.explode("issuelinks").alias("target"))
        .groupBy("ticket_id", "target")
        .agg(F.count(F.lit(1)).alias("links"))
    )
    known = table.select(F.col("ticket_id").alias("target"), F.lit(True).alias("known"))
    return edges.join(known, "target", "left").select(
        "ticket_id", "target", "links", F.coalesce(F.col("known"), F.lit(False)).alias("target_known")
    )


def overdue_unresolved(table: DataFrame, as_of) -> DataFrame:
    """Unresolved tickets whose due date is before as_of, with the days overdue."""
    day = F.lit(as_of).cast("date")
    return table.where(unresolved(F.col("resolution")) & (F.col("due_date") < day)).select(
        "ticket_id", "assignee", "project", "due_date", F.datediff(day, F.col("due_date")).alias("days_overdue")
    )


def orphan_people_refs(table: DataFrame, employees: DataFrame) -> DataFrame:
    """People named on synced tickets that have no employee row."""
    refs = table.select(
        "ticket_id",
        F.inline(F.array(*[F.struct(F.lit(r).alias("role"), F.col(r).alias("employee_id")) for r in PEOPLE])),
    ).where(F.col("employee_id").isNotNull())
    return refs.join(employees.select("employee_id"), "employee_id", "left_anti").select(
        "ticket_id", "role", "employee_id"
    )


def approx_distinct_tickets_per_member(elements: DataFrame, facts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per member: searches landed (exact) and distinct accepted ticket keys (HyperLogLog++).

    The sketch is a fixed-size partial aggregate, so a member whose searches make a large share
    of all pages costs the same memory as any other."""
    est = elements.groupBy("member").agg(F.approx_count_distinct("key", rsd).alias("tickets_estimate"))
    searches = facts.groupBy("member").agg(F.count_distinct("run_id", "member_pos").alias("searches"))
    return searches.join(est, "member", "left").select(
        "member",
        F.col("searches").cast("bigint"),
        F.coalesce(F.col("tickets_estimate"), F.lit(0)).cast("bigint").alias("tickets_estimate"),
    )


def label_variants(elements: DataFrame) -> DataFrame:
    """Exact labels that collapse to the same text once trimmed and lower-cased, when a
    normalized form has two or more spellings."""
    counts = (
        elements.select(F.explode("labels").alias("label"))
        .groupBy("label")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("label").isNotNull())
        .select(F.lower(strip_space(F.col("label"))).alias("normalized"), "label", "occurrences")
    )
    w = Window.partitionBy("normalized")
    return (
        counts.select("*", F.count(F.lit(1)).over(w).alias("spellings"))
        .where(F.col("spellings") > 1)
        .select("normalized", "label", "occurrences")
    )


def link_type_variants(elements: DataFrame, link_type: str = BUG_LINK_TYPE) -> DataFrame:
    """Outward link texts equal to the bug link once trimmed and lower-cased; only the exact
    text is kept on tickets."""
    links = elements.select("key", F.explode("issuelinks").alias("l")).where(
        F.col("l.outwardIssue").isNotNull() & F.col("l.type.outward").isNotNull()
    )
    x = links.select("key", F.col("l.type.outward").alias("outward")).where(
        F.lower(strip_space(F.col("outward"))) == F.lit(link_type.lower())
    )
    return x.groupBy("outward").agg(
        F.count(F.lit(1)).alias("links"), F.count_distinct("key").alias("tickets")
    ).select("outward", (F.col("outward") == F.lit(link_type)).alias("exact"), "links", "tickets")


TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}[+-]\d{4}$"


def utc_date(text: Column) -> Column:
    """The UTC calendar date of a yyyy-MM-ddTHH:mm:ss.SSS±hhmm text, independent of the
    session time zone: the local wall time minus the written offset."""
    local = F.substring(text, 1, 23).try_cast("timestamp_ntz")
    sign = F.when(F.substring(text, 24, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    minutes = sign * (F.substring(text, 25, 2).cast("int") * 60 + F.substring(text, 27, 2).cast("int"))
    return (local - F.make_dt_interval(mins=minutes)).cast("date")


def utc_shifted_dates(elements: DataFrame) -> DataFrame:
    """Accepted issues whose text date differs from the UTC date of the same instant."""
    fields = ["created", "updated", "resolutiondate"]
    x = elements.select(
        "run_id",
        "member_pos",
        "start_at",
        "pos",
        F.col("key").alias("ticket_id"),
        F.inline(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("text")) for f in fields])),
    ).where(F.col("text").rlike(TIMESTAMP_TEXT))
    x = x.select("*", date_prefix(F.col("text")).alias("text_date"), utc_date(F.col("text")).alias("utc_date"))
    return x.where(F.col("text_date") != F.col("utc_date")).select(
        "run_id", "member_pos", "start_at", "pos", "ticket_id", "field", "text_date", "utc_date"
    )


def server_filter_disagreements(rows: DataFrame, runs: DataFrame) -> DataFrame:
    """Accepted issues the local reading of the search would not return: created before the
    run's bound, or neither reported by nor assigned to the page's member."""
    x = rows.join(runs.select("run_id", "since_date"), "run_id")
    member = F.col("member")
    before = F.coalesce(F.col("created_date") < F.col("since_date"), F.lit(False))
    not_member = ~(
        F.coalesce(F.col("reporter") == member, F.lit(False)) | F.coalesce(F.col("assignee") == member, F.lit(False))
    )
    reasons = F.filter(
        F.array(F.when(before, F.lit("before_since")), F.when(not_member, F.lit("not_member"))),
        lambda r: r.isNotNull(),
    )
    return x.select(
        "run_id", "member_pos", "start_at", "pos", "ticket_id", F.explode(reasons).alias("reason"), "created_date",
        "since_date",
    )


def backlog_by_month(tickets: DataFrame) -> DataFrame:
    """Per project and month with any change: tickets created, resolved, and still open at its end.

    Every ticket counts once in the month it was created and once in the month it was resolved.  A
    ticket resolved before its creation date was never open, so it leaves in the month it came."""
    end = F.greatest("created_date", "resolved_date")
    changes = tickets.select("project", F.inline(F.array(
        F.struct(F.col("created_date").alias("day"), F.lit(1).alias("c"), F.lit(0).alias("r"), F.lit(1).alias("o")),
        F.struct(F.col("resolved_date").alias("day"), F.lit(0).alias("c"), F.lit(1).alias("r"), F.lit(0).alias("o")),
        F.struct(F.when(F.col("created_date").isNotNull() & F.col("resolved_date").isNotNull(), end).alias("day"),
                 F.lit(0).alias("c"), F.lit(0).alias("r"), F.lit(-1).alias("o")),
    ))).where("day IS NOT NULL")
    monthly = changes.groupBy("project", F.trunc("day", "month").alias("month")).agg(
        F.sum("c").alias("created"), F.sum("r").alias("resolved"), F.sum("o").alias("change")
    )
    so_far = Window.partitionBy("project").orderBy("month")
    return monthly.select("project", "month", "created", "resolved", F.sum("change").over(so_far).alias("open_at_end"))


BACKLOG_BY_MONTH_SQL = """
WITH months AS (
    SELECT DISTINCT project, date_trunc('month', day)::DATE AS month
    FROM (SELECT project, unnest([created_date, resolved_date]) AS day FROM tickets) WHERE day IS NOT NULL
)
SELECT m.project, m.month,
       count(*) FILTER (date_trunc('month', t.created_date) = m.month) AS created,
       count(*) FILTER (date_trunc('month', t.resolved_date) = m.month) AS resolved,
       count(*) FILTER (t.created_date <= last_day(m.month)
                        AND (t.resolved_date IS NULL OR t.resolved_date > last_day(m.month))) AS open_at_end
FROM months m JOIN tickets t ON t.project IS NOT DISTINCT FROM m.project
GROUP BY m.project, m.month
"""


# Run ids that one task adds up in a load report.
RUNS_PER_BIN = 10_000


def load_report(runs: DataFrame, tables: dict[str, tuple[DataFrame, DataFrame | None]],
                insert_only: tuple[str, ...] = ("employee",)) -> DataFrame:
    """Per run and table: rows inserted, rows updated, and the table's size once the run is loaded.

    `tables` maps a table's name to the (run_id, id) pairs that the runs bring and the stored
    rows (id), or None.
    Runs load by ascending run_id, and an id is inserted by the first run that brings it.  Later ones
    update it, except in the `insert_only` tables."""
    loads = []
    for name, (brought, stored) in tables.items():
        pairs = brought.select("run_id", "id").distinct()
        fresh = pairs if stored is None else pairs.join(stored, "id", "left_anti")
        inserted = fresh.groupBy("id").agg(F.min("run_id").alias("run_id"))
        each = pairs.groupBy("run_id").agg(F.count("id").alias("ids")).join(
            inserted.groupBy("run_id").agg(F.count("id").alias("inserted")), "run_id", "left"
        )
        loads.append(
            runs.select("run_id").join(each, "run_id", "left").select(
                "run_id", F.lit(name).alias("table_name"), F.coalesce("inserted", F.lit(0)).alias("inserted"),
                (F.lit(0) if name in insert_only else F.coalesce(F.col("ids") - F.coalesce("inserted", F.lit(0)), F.lit(0)))
                .cast("long").alias("updated"),
                F.lit(0 if stored is None else stored.count()).alias("at_first"),
            )
        )
    return _with_size_after(reduce(DataFrame.unionByName, loads))


def _with_size_after(loads: DataFrame) -> DataFrame:
    """Sums per bin of runs are carried forward, so that no task adds up all runs."""
    loads = loads.withColumn("bin", F.floor(F.col("run_id") / RUNS_PER_BIN))
    sums = loads.groupBy("table_name", "bin").agg(F.sum("inserted").alias("in_bin"))
    earlier = Window.partitionBy("table_name").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    carried = sums.select("table_name", "bin", F.coalesce(F.sum("in_bin").over(earlier), F.lit(0)).alias("carried"))
    in_bin = Window.partitionBy("table_name", "bin").orderBy("run_id")
    return loads.join(carried, ["table_name", "bin"]).select(
        "run_id", "table_name", "inserted", "updated",
        (F.col("at_first") + F.col("carried") + F.sum("inserted").over(in_bin)).alias("rows_after"),
    )


def labels_used_together(tickets: DataFrame, min_share: float = 0.0001) -> DataFrame:
    """Sets of two or more labels that at least two tickets and `min_share` of all labelled ones carry."""
    from pyspark.ml.fpm import FPGrowth

    labelled = tickets.where("labels IS NOT NULL").select(F.array_distinct(F.array_compact("labels")).alias("items"))
    # Written, as they are counted and then mined; the tickets may come from a whole sync.
    path = scratch_path(tickets.sparkSession, "labelled")
    labelled.write.parquet(path)
    labelled = tickets.sparkSession.read.schema(labelled.schema).parquet(path)
    total = labelled.count()
    least = max(2, math.ceil(min_share * total))
    # The model takes a share and rounds it up to a number of tickets.
    model = FPGrowth(minSupport=min(1.0, (least - 0.5) / max(1, total)))
    sets = model.fit(labelled).freqItemsets.where((F.size("items") > 1) & (F.col("freq") >= least))
    return sets.select(F.array_sort("items").alias("labels"), F.col("freq").alias("tickets"))
