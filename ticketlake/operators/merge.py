"""Keyed merges of a batch into the stored employee and ticket tables.

Both merges are pure functions of (stored table, batch), so they can be written as a new
version of a Parquet table, merged through JDBC, or applied per micro-batch of a stream.

Order matters for tickets: applying batch rows one at a time gives each ticket the kept columns
of its first row and the overwritten columns of its last.  DataFrames have no order, so every
row carries its arrival (run_id, member_pos, start_at, pos) and the collapse takes min_by and
max_by over it.  Both are partial aggregates, so a ticket that comes back thousands of times is
folded map-side before the shuffle instead of landing as one huge group on one task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlake.functions.columns import values_differ
from ticketlake.schemas import ARRIVAL, KEPT_COLUMNS, OVERWRITTEN_COLUMNS, TICKET_COLUMNS


def arrival() -> Column:
    return F.struct(*[F.col(c) for c in ARRIVAL])


def collapse_batch(rows: DataFrame) -> DataFrame:
    """One row per ticket: kept columns from its first row, the others from its last row.

    Also returns occurrences (rows of the ticket) and the run ids of its first and last rows."""
    a = arrival()
    collapsed = rows.groupBy("ticket_id").agg(
        F.min_by(F.struct(*KEPT_COLUMNS), a).alias("k"),
        F.max_by(F.struct(*OVERWRITTEN_COLUMNS), a).alias("o"),
        F.count(F.lit(1)).alias("occurrences"),
        F.min(a).getField("run_id").alias("first_run_id"),
        F.max(a).getField("run_id").alias("last_run_id"),
    )
    return collapsed.select(
        *[
            F.col(f"k.{c}").alias(c) if c in KEPT_COLUMNS else F.col(f"o.{c}").alias(c) if c != "ticket_id" else F.col(c)
            for c in TICKET_COLUMNS
        ],
        "occurrences",
        "first_run_id",
        "last_run_id",
    )


def upsert_joined(store: DataFrame, collapsed: DataFrame) -> DataFrame:
    """Stored and collapsed batch rows side by side, one row per ticket in either.

    Columns: ticket_id, in_store, in_batch, batch_rows, s (stored row struct), m (merged row
    struct).  A full outer join on the key; Spark plans it as a sort-merge join, which spills
    rather than failing when either side is large."""
    s = store.select("ticket_id", F.struct(*TICKET_COLUMNS[1:]).alias("s"), F.lit(True).alias("in_store"))
    b = collapsed.select(
        "ticket_id",
        F.struct(*TICKET_COLUMNS[1:]).alias("b"),
        F.lit(True).alias("in_batch"),
        F.col("occurrences").alias("batch_rows"),
    )
    j = s.join(b, "ticket_id", "full")
    in_store = F.coalesce(F.col("in_store"), F.lit(False))
    in_batch = F.coalesce(F.col("in_batch"), F.lit(False))
    merged = []
    for c in TICKET_COLUMNS[1:]:
        if c in KEPT_COLUMNS:
            v = F.when(in_store, F.col("s")[c]).otherwise(F.col("b")[c])
        else:
            v = F.when(in_batch, F.col("b")[c]).otherwise(F.col("s")[c])
        merged.append(v.alias(c))
    return j.select(
        "ticket_id",
        in_store.alias("in_store"),
        in_batch.alias("in_batch"),
        F.coalesce(F.col("batch_rows"), F.lit(0)).cast("bigint").alias("batch_rows"),
        "s",
        F.struct(*merged).alias("m"),
    )


def upsert(store: DataFrame, collapsed: DataFrame) -> DataFrame:
    """The ticket table after an unconditional upsert of the collapsed batch.

    A stored ticket keeps creator and created_date (even null); every other column is replaced by
    the batch value, null included, arrays whole.  Tickets absent from the batch are unchanged
    and nothing is deleted."""
    j = upsert_joined(store, collapsed)
    return j.select("ticket_id", *[F.col("m")[c].alias(c) for c in TICKET_COLUMNS[1:]])


def changed_rows(store: DataFrame, batch: DataFrame) -> DataFrame:
    """The rows of `upsert` for the tickets of a collapsed batch.

    `batch` is read several times and should be a written table.  Of the stored table, only the kept columns
    of its tickets are joined."""
    kept = [F.col(c).alias(f"stored_{c}") for c in KEPT_COLUMNS]
    stored = store.join(batch.select("ticket_id"), "ticket_id", "left_semi").select("ticket_id", *kept, F.lit(True).alias("known"))
    return batch.join(stored, "ticket_id", "left").select(*[
        F.when(F.col("known"), F.col(f"stored_{c}")).otherwise(F.col(c)).alias(c) if c in KEPT_COLUMNS else F.col(c)
        for c in TICKET_COLUMNS
    ])


def untouched_rows(store: DataFrame, batch: DataFrame) -> DataFrame:
    """The rows of `upsert` for stored tickets that the batch lacks.

    While the ids of the batch are small enough to broadcast, these rows are only read and written, never
    shuffled."""
    return store.join(batch.select("ticket_id"), "ticket_id", "left_anti").select(*TICKET_COLUMNS)


def upsert_outcomes(store: DataFrame, collapsed: DataFrame) -> DataFrame:
    """inserted / updated / untouched per ticket, whether its row changed, and its batch rows."""
    j = upsert_joined(store, collapsed)
    differs = F.lit(False)
    for c in TICKET_COLUMNS[1:]:
        differs = differs | values_differ(F.col("s")[c], F.col("m")[c])
    return j.select(
        "ticket_id",
        F.when(~F.col("in_store"), F.lit("inserted"))
        .when(F.col("in_batch"), F.lit("updated"))
        .otherwise(F.lit("untouched"))
        .alias("outcome"),
        F.when(~F.col("in_store"), F.lit(True)).when(F.col("in_batch"), differs).otherwise(F.lit(False)).alias(
            "changed"
        ),
        "batch_rows",
    )


def value_text(v: Column, dtype: str) -> Column:
    """A column value as text: dates yyyy-MM-dd, arrays compact JSON, null stays null."""
    if dtype == "array":
        return F.when(v.isNotNull(), F.to_json(v))
    if dtype == "date":
        return F.date_format(v, "yyyy-MM-dd")
    return v.cast("string")


def column_kind(name: str) -> str:
    if name in ("labels", "issuelinks"):
        return "array"
    if name.endswith("_date"):
        return "date"
    return "string"


def upsert_column_changes(store: DataFrame, collapsed: DataFrame) -> DataFrame:
    """For stored tickets the batch updates: one row per column whose value changed."""
    j = upsert_joined(store, collapsed).where(F.col("in_store") & F.col("in_batch"))
    changes = F.array(
        *[
            F.when(
                values_differ(F.col("s")[c], F.col("m")[c]),
                F.struct(
                    F.lit(c).alias("column"),
                    value_text(F.col("s")[c], column_kind(c)).alias("old_value"),
                    value_text(F.col("m")[c], column_kind(c)).alias("new_value"),
                ),
            )
            for c in OVERWRITTEN_COLUMNS
        ]
    )
    return j.select("ticket_id", F.inline(F.filter(changes, lambda x: x.isNotNull())))


def kept_column_conflicts(store: DataFrame, rows: DataFrame) -> DataFrame:
    """Incoming creator or created_date values of stored tickets that differ from the stored one.

    Batch rows are first counted per (ticket, creator, created_date) so that repeated copies
    collapse map-side; only those counts meet the stored table in the join."""
    incoming = rows.groupBy("ticket_id", "creator", "created_date").agg(F.count(F.lit(1)).alias("n"))
    stored = store.select("ticket_id", F.col("creator").alias("s_creator"), F.col("created_date").alias("s_created"))
    j = incoming.join(stored, "ticket_id")
    pairs = F.array(
        F.struct(
            F.lit("creator").alias("column"),
            F.col("s_creator").alias("stored_value"),
            F.col("creator").alias("incoming_value"),
            values_differ(F.col("creator"), F.col("s_creator")).alias("d"),
        ),
        F.struct(
            F.lit("created_date").alias("column"),
            F.date_format("s_created", "yyyy-MM-dd").alias("stored_value"),
            F.date_format("created_date", "yyyy-MM-dd").alias("incoming_value"),
            values_differ(F.col("created_date"), F.col("s_created")).alias("d"),
        ),
    )
    exploded = j.select("ticket_id", "n", F.inline(pairs)).where("d")
    return exploded.groupBy("ticket_id", "column", "incoming_value").agg(
        F.first("stored_value").alias("stored_value"), F.sum("n").cast("bigint").alias("occurrences")
    ).select("ticket_id", "column", "stored_value", "incoming_value", "occurrences")


def new_employee_names(people: DataFrame) -> DataFrame:
    """Per incoming employee id: the smallest non-null name (binary order of UTF-8, which is
    code-point order) and the number of distinct names, null counting as one."""
    return (
        people.where(F.col("employee_id").isNotNull())
        .groupBy("employee_id")
        .agg(
            F.min("employee_name").alias("employee_name"),
            (
                F.count_distinct("employee_name")
                + F.max(F.col("employee_name").isNull().cast("int"))
            ).cast("bigint").alias("names"),
        )
    )


def new_employees(store: DataFrame, people: DataFrame) -> DataFrame:
    """Incoming ids not yet stored, with the name each receives and how many names arrived."""
    return new_employee_names(people).join(store.select("employee_id"), "employee_id", "left_anti")


def insert_if_absent(store: DataFrame, people: DataFrame) -> DataFrame:
    """The employee table after inserting new ids only; stored rows never change."""
    added = new_employees(store, people).select("employee_id", "employee_name")
    return store.select("employee_id", "employee_name").unionByName(added)
