"""Paging through the search: advance by issues returned, retry failures, stop on bad pages."""

import json

from pyspark.sql import functions as F

from ticketlake.sources.search_api import fetch_search_pages, stamp_landed


def _requests(spark):
    fields = ["status", "issuetype"]
    rows = [
        (1, 0, "AAA111", "search-a", fields, 0, 50),
        (1, 1, "BBB222", "search-b", fields, 0, 50),
        (2, 0, "CCC333", "search-c", fields, 0, 50),
    ]
    return spark.createDataFrame(
        rows, "run_id BIGINT, member_pos INT, member STRING, jql STRING, fields ARRAY<STRING>, start_at INT, max_results INT"
    )


def test_paging_retries_and_bad_pages(spark):
    # Made-up tracker responses for the test: search-a has 45 issues and the server caps pages at
    # 20; search-b's request at offset 20 fails once in transport; search-c gets a gateway error page.
    sizes = {"search-a": 45, "search-b": 30}

    def transport(url, payload, headers, timeout):
        assert "Authorization" not in json.dumps(payload)
        jql, start = payload["jql"], payload["startAt"]
        if jql == "search-c":
            return 502, "<html>Bad gateway</html>"
        if jql == "search-b" and start == 20 and not transport_failed_once(jql, start):
            raise ConnectionResetError("connection reset")
        n = max(0, min(20, payload["maxResults"], sizes[jql] - start))
        issues = [{"key": f"{jql}-{start + i}", "fields": {}} for i in range(n)]
        return 200, json.dumps({"startAt": start, "maxResults": 20, "total": sizes[jql], "issues": issues})

    failed = set()

    def transport_failed_once(jql, start):
        # Within one task the first call fails and the retry succeeds.
        if (jql, start) in failed:
            return True
        failed.add((jql, start))
        return False

    pages = fetch_search_pages(_requests(spark), "https://tracker.invalid", transport=transport, parallelism=2)
    got = {(r.run_id, r.member_pos, r.start_at, r.http_status, r.error is not None): r for r in pages.collect()}
    a = sorted(k[2] for k in got if k[:2] == (1, 0))
    assert a == [0, 20, 40, 45]
    b = sorted((k[2], k[4]) for k in got if k[:2] == (1, 1))
    assert b == [(0, False), (20, False), (20, True), (30, False)]
    c = [k for k in got if k[:2] == (2, 0)]
    assert c == [(2, 0, 0, 502, False)]
    keys = pages.where(F.col("error").isNull() & (F.col("http_status") == 200)).select(
        F.explode(F.from_json("body", "issues ARRAY<STRUCT<key: STRING>>").issues.key).alias("k")
    )
    assert keys.count() == keys.distinct().count() == 75
    assert stamp_landed(pages).where(F.col("landed_at").isNull()).count() == 0
