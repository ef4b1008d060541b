"""The landing area and the streaming sync end with the same tables as the batch sync."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from ticketlake.plans import jobs
from ticketlake.operators.issues import issue_elements
from ticketlake.operators.pages import run_summary
from ticketlake.plans.inputs import SyncInputs
from ticketlake.plans.sync import sync
from ticketlake.streaming import restart


def _h(v):
    return tuple(_h(x) for x in v) if isinstance(v, (list, tuple)) else v


def rows(df, columns=None):
    return Counter(_h(r) for r in df.select(*(columns or df.columns)).collect())


@pytest.fixture(scope="module")
def odd(spark):
    return data_dir("odd")


@pytest.fixture(scope="module")
def batch_tables(spark, odd):
    return {
        "ticket": rows(jobs.sync_ticket_table(spark, odd)),
        "employee": rows(jobs.sync_employee_table(spark, odd)),
        "rejects": rows(jobs.sync_rejects(spark, odd)),
        "summary": rows(jobs.sync_run_summary(spark, odd)),
    }


def _assert_equals_batch(s, batch_tables):
    assert rows(s.ticket_table()) == batch_tables["ticket"]
    assert rows(s.employee_table()) == batch_tables["employee"]
    assert rows(s.reject_table()) == batch_tables["rejects"]
    assert rows(s.run_summary()) == batch_tables["summary"]


def test_stream_over_landing(spark, odd, batch_tables):
    s = jobs.streaming_sync(spark, odd, max_files_per_trigger=60)
    assert len(s.tickets.changes.committed()) >= 2
    _assert_equals_batch(s, batch_tables)

    lag = s.landing_lag().orderBy("batch_id").collect()
    pages = SyncInputs(spark, odd).pages
    assert sum(r["pages"] for r in lag) == pages.count()
    bounds = pages.agg(F.min("landed_at"), F.max("landed_at")).first()
    assert (min(r["first_landed_at"] for r in lag), max(r["last_landed_at"] for r in lag)) == tuple(bounds)
    assert [r["merged_at"] for r in lag] == sorted({r["merged_at"] for r in lag})
    for r in lag:
        assert r["min_wait"] <= r["mean_wait"] <= r["max_wait"]
        assert r["max_wait"] == pytest.approx((r["merged_at"] - r["first_landed_at"]).total_seconds())


def test_restart_reads_many_runs_in_few_batches(spark, tmp_path):
    for run in range(400):
        (tmp_path / f"run_id={run}").mkdir()
    assert restart.files_per_trigger(spark, str(tmp_path)) == 100
