"""The Spark sync against the row-by-row model of tests/brute_force.py on whole small tables."""

import pandas as pd
import pytest

from conftest import data_dir
from brute_force import COLUMNS, apply_in_order, elements, employee_table, people, ticket_rows
from ticketlake.plans import jobs

FOLDERS = ["sf0.001", "odd"]


def load(spark, folder):
    d = data_dir(folder)
    read = lambda n: spark.read.parquet(f"{d}/{n}.parquet").toPandas()
    pages = read("search_pages")
    pages = pages.astype(object).where(pages.notna(), None)
    return d, pages, read("sync_runs"), read("ticket_store"), read("employee_store")


def norm(v):
    if v is None:
        return None
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, list):
        return tuple(v)
    if isinstance(v, float) and pd.isna(v):
        return None
    return v


def spark_rows(df, cols):
    return sorted((tuple(norm(r[c]) for c in cols) for r in df.collect()), key=repr)


@pytest.mark.parametrize("folder", FOLDERS)
def test_verdicts(spark, folder):
    d, pages, runs, _, _ = load(spark, folder)
    want = sorted(
        ((e["run_id"], e["member_pos"], e["start_at"], e["pos"], e["issue_key"], e["reject_reason"]) for e in elements(pages, runs)),
        key=repr,
    )
    got = spark_rows(jobs.validate_issues(spark, d), ["run_id", "member_pos", "start_at", "pos", "issue_key", "reject_reason"])
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_ticket_rows(spark, folder):
    d, pages, runs, _, _ = load(spark, folder)
    cols = ["run_id", "member_pos", "start_at", "pos", *COLUMNS]
    want = sorted((tuple(norm(r[c]) for c in cols) for r in ticket_rows(pages, runs)), key=repr)
    assert spark_rows(jobs.ticket_rows(spark, d), cols) == want


def store_dict(store: pd.DataFrame) -> dict:
    store = store.astype(object).where(store.notna(), None)
    return {r["ticket_id"]: {c: norm(r[c]) for c in COLUMNS} for r in store.to_dict("records")}


@pytest.mark.parametrize("folder", FOLDERS)
def test_sync_ticket_table(spark, folder):
    d, pages, runs, store, _ = load(spark, folder)
    table = apply_in_order(store_dict(store), ticket_rows(pages, runs))
    want = sorted((tuple(norm(v[c]) for c in COLUMNS) for v in table.values()), key=repr)
    assert spark_rows(jobs.sync_ticket_table(spark, d), COLUMNS) == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_sync_allow_unassigned(spark, folder):
    d, pages, runs, store, _ = load(spark, folder)
    table = apply_in_order(store_dict(store), ticket_rows(pages, runs, allow_unassigned=True))
    want = sorted((tuple(norm(v[c]) for c in COLUMNS) for v in table.values()), key=repr)
    assert spark_rows(jobs.sync_allow_unassigned(spark, d), COLUMNS) == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_collapse_batch(spark, folder):
    d, pages, runs, _, _ = load(spark, folder)
    table = apply_in_order({}, ticket_rows(pages, runs))
    want = sorted((tuple(norm(v[c]) for c in COLUMNS) for v in table.values()), key=repr)
    assert spark_rows(jobs.collapse_ticket_batch(spark, d), COLUMNS) == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_sync_employee_table(spark, folder):
    d, pages, runs, _, emp = load(spark, folder)
    emp = emp.astype(object).where(emp.notna(), None)
    table = employee_table(emp, people(pages, runs))
    want = sorted(table.items(), key=repr)
    assert spark_rows(jobs.sync_employee_table(spark, d), ["employee_id", "employee_name"]) == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_incremental_and_as_of_equal_full_sync(spark, folder):
    d = data_dir(folder)
    full = spark_rows(jobs.sync_ticket_table(spark, d), COLUMNS)
    assert spark_rows(jobs.incremental_sync_from_run(spark, d), COLUMNS) == full
    assert spark_rows(jobs.ticket_table_as_of_run(spark, d, cut=10**12), COLUMNS) == full
    store = spark_rows(spark.read.parquet(f"{d}/ticket_store.parquet"), COLUMNS)
    assert spark_rows(jobs.ticket_table_as_of_run(spark, d, cut=-1), COLUMNS) == store
