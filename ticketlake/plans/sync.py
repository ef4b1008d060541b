"""The batch sync: landed pages in, rejects set aside, employees and tickets merged and written.

Order of writes follows the load it replaces: rejects, then the employee table, then the ticket
table, each as a new complete version (see `VersionedTable`), and last the number of rows each of them
took.  Every response is parsed once; its validated elements are persisted and feed all writes.

The tickets of a sync are written as a table of their own first.  Their number then decides how they are
merged: stored tickets that a small batch does not touch are copied without a shuffle.

`strict=True` checks every page and issue before any write and writes nothing when one would be
rejected, as a one-shot load that must not be partial.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.operators import issues as I
from ticketlake.operators.merge import changed_rows, collapse_batch, insert_if_absent, untouched_rows
from ticketlake.schemas import EMPLOYEE_SCHEMA, REJECT_SCHEMA, TICKET_COLUMNS, TICKET_SCHEMA
from ticketlake.sinks.versioned import VersionedTable, scratch_path


WRITTEN_SCHEMA = "table_name STRING, inserted BIGINT, updated BIGINT, rows BIGINT"


def rejects(elements: DataFrame) -> DataFrame:
    """The rows of `landed_elements` or `issue_elements` that cannot be loaded, with reason and raw text."""
    return elements.where(F.col("reject_reason").isNotNull()).select(*REJECT_SCHEMA.fieldNames())


@dataclass
class SyncTargets:
    """Where a sync writes: versioned ticket, employee and reject tables under one folder."""

    spark: SparkSession
    root: str
    tickets: VersionedTable = field(init=False)
    employees: VersionedTable = field(init=False)
    rejects: VersionedTable = field(init=False)
    written: VersionedTable = field(init=False)

    def __post_init__(self):
        r = self.root.rstrip("/")
        self.tickets = VersionedTable(self.spark, f"{r}/ticket")
        self.employees = VersionedTable(self.spark, f"{r}/employee")
        self.rejects = VersionedTable(self.spark, f"{r}/rejects")
        self.written = VersionedTable(self.spark, f"{r}/written")

    def ticket_table(self, version: int | None = None) -> DataFrame:
        return self.tickets.read(version, TICKET_SCHEMA).select(*TICKET_COLUMNS)

    def employee_table(self, version: int | None = None) -> DataFrame:
        return self.employees.read(version, EMPLOYEE_SCHEMA)

    def reject_table(self, version: int | None = None) -> DataFrame:
        return self.rejects.read(version, REJECT_SCHEMA)

    def written_rows(self, version: int | None = None) -> DataFrame:
        """Per table: the rows that the sync inserted and updated, and the table's rows after it."""
        return self.written.read(version)


@dataclass
class SyncResult:
    loaded: bool
    rejects: int
    version: int | None
    rows_written: dict = field(default_factory=dict)


def sync(
    spark: SparkSession,
    pages: DataFrame,
    runs: DataFrame,
    ticket_store: DataFrame,
    employee_store: DataFrame,
    targets: SyncTargets,
    version: int,
    strict: bool = False,
    allow_unassigned: bool = False,
) -> SyncResult:
    """Merge all given landed pages into the given stored tables and write version `version`.

    Returns what was written.  A version already complete is left as it is, so rerunning a
    finished sync with the same version changes nothing."""
    landed = I.landed_elements(pages, runs, allow_unassigned=allow_unassigned).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rejected = rejects(landed)
        if strict:
            n = rejected.count()
            if n:
                return SyncResult(False, n, None, {})
        elements = landed.where(F.col("pos").isNotNull())
        _write(targets.rejects, rejected, version)
        _write(targets.employees, insert_if_absent(employee_store, I.unpivot_people(elements)), version)
        if not targets.tickets.has(version):
            path = scratch_path(spark, "ticket-batch")
            collapse_batch(I.ticket_rows(I.flatten(elements))).write.parquet(path)
            batch = spark.read.parquet(path)
            targets.tickets.write(untouched_rows(ticket_store, batch).unionByName(changed_rows(ticket_store, batch)), version)
        written = _count_written(landed, ticket_store, employee_store, targets, version)
        return SyncResult(True, written["rejects"], version, written)
    finally:
        landed.unpersist()


def _write(table: VersionedTable, df: DataFrame, version: int) -> None:
    if not table.has(version):
        table.write(df, version)


def _count_written(landed: DataFrame, ticket_store: DataFrame, employee_store: DataFrame, targets: SyncTargets,
                   version: int) -> dict[str, int]:
    """Count what the sync changed in each table, keep the counts beside the tables, and return the
    rows of each table.  Parquet keeps row counts in its footers."""
    if not targets.written.has(version):
        tickets, employees = targets.ticket_table(version).count(), targets.employee_table(version).count()
        n_rejects, before = targets.reject_table(version).count(), ticket_store.count()
        in_batch = I.accepted(landed).agg(F.count_distinct("key")).first()[0]
        counts = [
            ("rejects", n_rejects, 0, n_rejects), ("employee", employees - employee_store.count(), 0, employees),
            ("ticket", tickets - before, in_batch - (tickets - before), tickets),
        ]
        targets.written.write(targets.spark.createDataFrame(counts, WRITTEN_SCHEMA).coalesce(1), version)
    return {r["table_name"]: r["rows"] for r in targets.written_rows(version).collect()}
