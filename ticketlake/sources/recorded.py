"""Searches answered from recorded responses instead of the tracker.

A recorded response holds the answer to one request: its search text, offset and page size.  Paging
follows the rules of the live fetcher, but all searches are followed at once: the offsets and issue
counts recorded for a search are folded in order, and the response texts join only the requests sent.
"""

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.functions.json import parse_response
from ticketlake.schemas import LANDED_PAGE_COLUMNS

REQUEST_KEY = ["jql", "start_at", "max_results"]


def follow_searches(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Every request that following `requests` to their ends sends, with http_status, body and error.

    `requests` are the fetcher's (run_id, member_pos, member, jql, fields, start_at, max_results);
    `responses` are (jql, start_at, max_results, http_status, body, error).  A search goes on behind the
    issues returned and ends at an empty page, a failure, a body without issues, a request that has no
    response (its answer is null), or at the request's `stop_at`, if that column is given and not null.
    A request that two searches of the same member reach is sent once."""
    if "stop_at" not in requests.columns:
        requests = requests.withColumn("stop_at", F.lit(None).cast("int"))
    issues = F.when(F.col("error").isNull(), F.size(parse_response(F.col("body"))["issues"]))
    recorded = responses.select(*REQUEST_KEY, F.coalesce(issues, F.lit(0)).alias("n"))
    pages = recorded.groupBy("jql", "max_results").agg(F.sort_array(F.collect_list(F.struct("start_at", "n"))).alias("pages"))

    def send(sent, page):
        following = page["start_at"] + page["n"]
        ends = (page["n"] <= 0) | F.coalesce(following >= F.col("stop_at"), F.lit(False))
        return F.when(
            page["start_at"] == sent["next"],
            F.struct(F.when(~ends, following).alias("next"), F.array_append(sent["offsets"], page["start_at"]).alias("offsets")),
        ).otherwise(sent)

    start = F.struct(F.col("start_at").alias("next"), F.array().cast("array<int>").alias("offsets"))
    # An offset still to come when the recorded pages are through has no response.
    offsets = F.aggregate(
        F.coalesce("pages", F.array().cast("array<struct<start_at: int, n: int>>")), start, send,
        lambda sent: F.array_compact(F.array_append(sent["offsets"], sent["next"])),
    )
    sent = requests.join(pages, ["jql", "max_results"], "left").select(
        "run_id", "member_pos", "member", F.explode(offsets).alias("start_at"), "max_results", "jql", "fields"
    ).dropDuplicates(["run_id", "member_pos", "start_at"])
    answers = responses.select(*REQUEST_KEY, "http_status", "body", "error")
    return sent.join(answers, REQUEST_KEY, "left").select(*sent.columns, "http_status", "body", "error")


def as_landed(answers: DataFrame) -> DataFrame:
    """The answers as landed pages, fetched now."""
    now = F.lit(datetime.now(timezone.utc))
    unanswered = F.when(F.col("http_status").isNull() & F.col("body").isNull(), F.lit("no answer"))
    return answers.withColumns(
        {"fetched_at": now, "landed_at": now, "error": F.coalesce("error", unanswered)}
    ).select(*LANDED_PAGE_COLUMNS)
