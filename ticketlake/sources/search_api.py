"""Extract: page through the tracker's search for every planned request, in parallel.

The requests (one per run and member entry, see `build_search_requests`) are spread over tasks,
and each task pages through its searches with `mapInPandas`.  Paging inside one search is
sequential by nature: the next offset is the previous offset plus the number of issues the
server returned (not the requested page size, which would skip issues when the server caps its
pages), and a search ends at its first empty page.  Every response becomes one landed-page row,
as the landing area stores it:

* a transport failure gives a row with `error` set; the same offset is tried again up to
  `retries` times, each failure kept as its own row, and the search stops if all fail;
* a response whose body holds no issues array (an HTML gateway page, a JSON error) is kept with
  its status and body, and the search stops there, since it cannot advance.

Credentials never travel in options or rows: executors read the user and token from the
environment variables named by `auth_env`, and the token is never logged or stored.
"""

from __future__ import annotations

import base64
import json
import os
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.schemas import LANDED_PAGE_SCHEMA

# Search endpoint path of the tracker's public REST interface.
SEARCH_PATH = "/rest/api/2/search"

# Pages handed back to Spark at a time, bounding the response text a task holds.
ROWS_PER_CHUNK = 64

# Transport: (url, JSON payload, headers, timeout seconds) -> (HTTP status, response text).
# Raises OSError (URLError included) when no response arrives.
Transport = Callable[[str, dict, dict, float], tuple]


def http_transport(url: str, payload: dict, headers: dict, timeout: float) -> tuple:
    req = urllib.request.Request(url, data=json.dumps(payload).encode("utf-8"), headers=headers, method="POST")
    try:
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as e:
        return e.code, e.read().decode("utf-8", errors="replace")


def _auth_headers(auth_env: tuple[str, str]) -> dict:
    user, token = (os.environ.get(n) for n in auth_env)
    headers = {"Content-Type": "application/json", "Accept": "application/json"}
    if user and token:
        headers["Authorization"] = "Basic " + base64.b64encode(f"{user}:{token}".encode()).decode()
    return headers


def _issue_count(text: str):
    """Number of issues in a response body, or None when it holds no issues array."""
    try:
        doc = json.loads(text)
    except (ValueError, TypeError):
        return None
    issues = doc.get("issues") if isinstance(doc, dict) else None
    return len(issues) if isinstance(issues, list) else None


def _now() -> datetime:
    return datetime.now(timezone.utc)


def page_search(req, base_url: str, transport: Transport, headers: dict, retries: int, timeout: float) -> Iterator[dict]:
    """Landed-page rows of one search, in fetch order."""
    start_at = int(req["start_at"])
    while True:
        payload = {"jql": req["jql"], "startAt": start_at, "maxResults": int(req["max_results"]),
                   "fields": list(req["fields"])}
        row = {"run_id": req["run_id"], "member_pos": req["member_pos"], "member": req["member"],
               "start_at": start_at, "max_results": int(req["max_results"])}
        status = text = None
        for _ in range(retries + 1):
            try:
                status, text = transport(base_url.rstrip("/") + SEARCH_PATH, payload, headers, timeout)
                break
            except OSError as e:
                yield {**row, "fetched_at": _now(), "landed_at": None, "http_status": None, "body": None,
                       "error": f"{type(e).__name__}: {e}"}
        if text is None:
            return
        yield {**row, "fetched_at": _now(), "landed_at": None, "http_status": status, "body": text, "error": None}
        n = _issue_count(text)
        if not n:
            return
        start_at += n


def fetch_search_pages(requests: DataFrame, base_url: str, transport: Transport | None = None,
                       auth_env: tuple[str, str] = ("TRACKER_USER", "TRACKER_TOKEN"),
                       retries: int = 2, timeout: float = 60.0, parallelism: int | None = None) -> DataFrame:
    """Landed-page rows for every request row (run_id, member_pos, member, jql, fields, start_at,
    max_results).  Searches are hashed over `parallelism` tasks (default: the session's
    parallelism), so that many searches are fetched at once while each is paged in order.

    `landed_at` is left null; the landing stamps it."""
    spark = requests.sparkSession
    n = parallelism or spark.sparkContext.defaultParallelism
    send = transport or http_transport

    names = LANDED_PAGE_SCHEMA.fieldNames()

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        headers = _auth_headers(auth_env)
        rows = []
        for b in batches:
            for _, req in b.iterrows():
                for r in page_search(req, base_url, send, headers, retries, timeout):
                    rows.append(r)
                    if len(rows) >= ROWS_PER_CHUNK:
                        yield pd.DataFrame(rows, columns=names)
                        rows = []
        if rows:
            yield pd.DataFrame(rows, columns=names)

    cols = ["run_id", "member_pos", "member", "jql", "fields", "start_at", "max_results"]
    return requests.select(*cols).repartition(n, "run_id", "member_pos").mapInPandas(fetch, LANDED_PAGE_SCHEMA)


def stamp_landed(pages: DataFrame) -> DataFrame:
    """Set landed_at on freshly fetched rows that have none, as they are handed to the landing."""
    return pages.withColumn("landed_at", F.coalesce(F.col("landed_at"), F.current_timestamp()))
