"""Physical plans keep the properties the jobs rely on at scale."""

from conftest import data_dir
from ticketlake.plans.inputs import SyncInputs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _page_scan_lines(plan: str) -> list[str]:
    return [line for line in plan.splitlines() if "FileScan" in line and "search_pages" in line]


def test_json_parse_stays_out_of_the_page_scan(spark):
    """The body is parsed once, after the pages are spread over the cores, never in a filter
    pushed into the scan's few tasks."""
    plan = _plan(SyncInputs(spark, data_dir("sf0.001")).elements(raw="none"))
    scans = _page_scan_lines(plan)
    assert scans and not any("parseJson" in s for s in scans)


def test_page_scan_reads_only_needed_columns(spark):
    plan = _plan(SyncInputs(spark, data_dir("sf0.001")).facts.select("run_id", "status"))
    scans = _page_scan_lines(plan)
    assert scans and all("landed_at" not in s.split("ReadSchema")[-1] for s in scans)
    assert all("max_results" not in s.split("ReadSchema")[-1] for s in scans)
