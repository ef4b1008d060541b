"""Page-health reports and the search plan against DuckDB statements of what they return."""

import pytest

from conftest import data_dir
from sql_compare import assert_same
from ticketlake.operators import pages, search
from ticketlake.plans import jobs

CASES = [
    (jobs.duplicate_landed_pages, pages.DUPLICATE_LANDED_PAGES_SQL),
    (jobs.late_landed_pages, pages.LATE_LANDED_PAGES_SQL),
    (jobs.run_timings, pages.RUN_TIMINGS_SQL),
    (jobs.build_search_requests, search.BUILD_SEARCH_REQUESTS_SQL),
    (jobs.paging_gaps, pages.PAGING_GAPS_SQL),
    (jobs.search_completeness, pages.SEARCH_COMPLETENESS_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    root = data_dir(folder)
    assert_same(job(spark, root), root, sql)
