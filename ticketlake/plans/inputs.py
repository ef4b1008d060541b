"""Stored inputs of a sync and the derived frames most jobs share.

Inputs are Parquet tables in one folder: team_members, sync_runs, search_pages (the landed
pages), employee_store and ticket_store.  Landed pages are always read with their fixed schema.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.operators import issues as I
from ticketlake.operators.merge import collapse_batch, insert_if_absent, upsert
from ticketlake.operators.pages import page_facts
from ticketlake.schemas import EMPLOYEE_SCHEMA, TICKET_COLUMNS, TICKET_SCHEMA
from ticketlake.sources.tables import read_landed_pages, read_table, table_path


class SyncInputs:
    """Lazily built frames over one input folder.  Nothing is computed until an action runs."""

    def __init__(self, spark: SparkSession, root: str, allow_unassigned: bool = False,
                 min_run_id: int | None = None, max_run_id: int | None = None):
        self.spark = spark
        self.root = root
        self.allow_unassigned = allow_unassigned
        self.min_run_id = min_run_id
        self.max_run_id = max_run_id

    @cached_property
    def pages(self) -> DataFrame:
        """Landed pages, limited to a run range when one is given; the bound on run_id reaches
        the Parquet scan as a pushed filter."""
        p = read_landed_pages(self.spark, table_path(self.root, "search_pages"))
        if self.min_run_id is not None:
            p = p.where(F.col("run_id") > F.lit(self.min_run_id))
        if self.max_run_id is not None:
            p = p.where(F.col("run_id") <= F.lit(self.max_run_id))
        return p

    @cached_property
    def runs(self) -> DataFrame:
        return read_table(self.spark, self.root, "sync_runs")

    @cached_property
    def members(self) -> DataFrame:
        return read_table(self.spark, self.root, "team_members")

    @cached_property
    def ticket_store(self) -> DataFrame:
        return self.spark.read.schema(TICKET_SCHEMA).parquet(table_path(self.root, "ticket_store")).select(
            *TICKET_COLUMNS
        )

    @cached_property
    def employee_store(self) -> DataFrame:
        return self.spark.read.schema(EMPLOYEE_SCHEMA).parquet(table_path(self.root, "employee_store"))

    @cached_property
    def facts(self) -> DataFrame:
        return page_facts(self.pages)

    def elements(self, raw: str = "rejected") -> DataFrame:
        return I.issue_elements(self.pages, self.runs, allow_unassigned=self.allow_unassigned, raw=raw)

    @cached_property
    def all_elements(self) -> DataFrame:
        return self.elements()

    @cached_property
    def accepted(self) -> DataFrame:
        return I.select_requested_fields(self.all_elements)

    @cached_property
    def rows(self) -> DataFrame:
        """Ticket rows of accepted issues with their arrival and searched member."""
        return I.ticket_rows(I.flatten(self.all_elements))

    @cached_property
    def people(self) -> DataFrame:
        return I.unpivot_people(self.all_elements)

    @cached_property
    def collapsed(self) -> DataFrame:
        return collapse_batch(self.rows)

    @cached_property
    def ticket_table(self) -> DataFrame:
        """The ticket table after merging every landed run into the stored one (not written)."""
        return upsert(self.ticket_store, self.collapsed)

    @cached_property
    def employee_table(self) -> DataFrame:
        return insert_if_absent(self.employee_store, self.people)


def first_team(members: DataFrame) -> str:
    """The alphabetically first team name: a deterministic default when no team is given."""
    return members.agg(F.min("team")).first()[0]
