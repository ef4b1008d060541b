"""From landed search responses to validated, typed issue elements and ticket rows.

Each landed response is split into the texts of its issues, and each issue is parsed, validated and
projected to the requested fields on its own, on the map side.  The raw response text (often
carrying long unrequested fields) never crosses a shuffle.  The only shuffle is on the page key, to
keep one version of each page: identical landed copies count once, and of several readable
responses for the same (run, member, offset) the latest fetched wins.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlake.functions.columns import (
    date_prefix,
    default_resolution,
    empty_array_to_null,
    id_name_pair,
    outward_link_keys,
)
from ticketlake.functions.json import (
    absent,
    as_array,
    as_object,
    as_string,
    is_string,
    issue_texts,
    parse_response,
    present,
    wrong_type,
)
from ticketlake.schemas import ARRIVAL, BUG_LINK_TYPE, PAGE_KEY

PEOPLE = ["creator", "assignee", "reporter"]
DATE_FIELDS = ["created", "due", "updated", "resolutiondate"]
# Fields whose absence rejects an issue, in the order they are checked.
MANDATORY = ["issuetype", "status", "creator", "assignee", "reporter", "labels", "created", "project", "issuelinks"]

LINK_TYPE = "array<struct<type: struct<outward: string>, outwardIssue: struct<key: string>>>"


def page_issues(pages: DataFrame) -> DataFrame:
    """Adds `issues` to landed rows: the JSON text of each issue, null if there was a transport error or
    the body is not a JSON object holding an issues array."""
    issues = F.when(F.col("error").isNull(), parse_response(F.col("body"))["issues"])
    parsed = pages.withColumn("issues", issues)
    return parsed.withColumn("issues", issue_texts(F.col("body"), F.col("issues")))


def _object_bad(v: Column, obj: Column, leaves) -> Column:
    """Present but not an object, or one of its read leaves present but not a string."""
    bad = present(v) & obj.isNull()
    for leaf in leaves:
        bad = bad | wrong_type(obj[leaf], is_string)
    return bad


REQUESTED_COLUMNS = [
    "key", "issuetype", "status", "creator", "assignee", "reporter", "labels", "created", "due",
    "updated", "resolutiondate", "project", "resolution", "issuelinks", "problem",
]

OBJECT_FIELDS = {
    "issuetype": ["name"],
    "status": ["name"],
    "creator": ["name", "displayName"],
    "assignee": ["name", "displayName"],
    "reporter": ["name", "displayName"],
    "project": ["key", "name"],
    "resolution": ["name"],
    "problem": ["value"],
}

TYPED = {
    "issuetype": "struct<name: string>",
    "status": "struct<name: string>",
    "creator": "struct<name: string, displayName: string>",
    "assignee": "struct<name: string, displayName: string>",
    "reporter": "struct<name: string, displayName: string>",
    "project": "struct<key: string, name: string>",
    "resolution": "struct<name: string>",
    "problem": "struct<value: string>",
}


def _explode_elements(pages: DataFrame) -> DataFrame:
    """One row per issue element, with each read field pulled out as its own VARIANT column.

    The work is split over several projections so that every JSON value is read once and then
    reused; Spark keeps a projection separate when merging it would repeat an expensive expression.
    """
    lineage = [*PAGE_KEY, "member", "fetched_at", "readable", "failure"]
    fields = [c for c in REQUESTED_COLUMNS if c not in ("key", "problem")]
    # posexplode_outer keeps one marker row (pos null) for a page with no issues, so that an
    # empty later version of a page still supersedes an earlier one with issues.
    x = pages.select(*lineage, "problem_field", F.posexplode_outer("issues").alias("pos", "text"))
    x = x.select("*", as_object(F.try_parse_json("text"), "key", "fields").alias("m"))
    x = x.select("*", F.col("m")["key"].alias("v_key"), F.col("m")["fields"].alias("v_fields")).withColumn(
        "f", as_object(F.col("v_fields"), *fields)
    )
    problem_path = F.concat(F.lit("$['"), F.col("problem_field"), F.lit("']"))
    x = x.select(
        "*",
        *[F.col("f")[n].alias(f"v_{n}") for n in fields],
        F.when(F.col("f").isNotNull(), F.try_variant_get("v_fields", problem_path, "variant")).alias("v_problem"),
    )
    objects = [as_object(F.col(f"v_{n}"), *leaves).alias(f"o_{n}") for n, leaves in OBJECT_FIELDS.items()]
    links = F.transform(
        as_array(F.col("v_issuelinks")), lambda l: F.struct(l.alias("v"), as_object(l, "type", "outwardIssue").alias("o"))
    )
    x = x.select("*", *objects, as_array(F.col("v_labels")).alias("a_labels"), links.alias("a_links"))
    return x.withColumn(
        "a_links",
        F.transform(
            "a_links",
            lambda l: F.struct(
                l["v"].alias("v"),
                l["o"].alias("o"),
                l["o"]["type"].alias("v_type"),
                as_object(l["o"]["type"], "outward").alias("o_type"),
                l["o"]["outwardIssue"].alias("v_out"),
                as_object(l["o"]["outwardIssue"], "key").alias("o_out"),
            ),
        ),
    )


def _reject_reason(allow_unassigned: bool, link_type: str) -> Column:
    """The first reason an issue element cannot become a ticket row, or null when it can.

    'malformed' (element or fields not an object, or a read field of the wrong JSON type), then
    'missing:<field>' in key, issuetype, status, creator, assignee, reporter, labels, created,
    project, issuelinks order (absent and null alike; a person without a name is missing), then
    'bad_link', then 'bad_date'.
    """
    c = F.col
    malformed = c("m").isNull() | (present(c("v_fields")) & c("f").isNull()) | wrong_type(c("v_key"), is_string)
    for name, leaves in OBJECT_FIELDS.items():
        malformed = malformed | _object_bad(c(f"v_{name}"), c(f"o_{name}"), leaves)
    malformed = (
        malformed
        | (present(c("v_labels")) & c("a_labels").isNull())
        | F.coalesce(F.exists("a_labels", lambda x: wrong_type(x, is_string)), F.lit(False))
        | (present(c("v_issuelinks")) & c("a_links").isNull())
        | F.coalesce(
            F.exists(
                "a_links",
                lambda l: (present(l["v"]) & l["o"].isNull())
                | _object_bad(l["v_type"], l["o_type"], ["outward"])
                | _object_bad(l["v_out"], l["o_out"], ["key"]),
            ),
            F.lit(False),
        )
    )
    for name in DATE_FIELDS:
        malformed = malformed | wrong_type(c(f"v_{name}"), is_string)

    reason = F.when(malformed, F.lit("malformed")).when(absent(c("v_key")), F.lit("missing:key"))
    for name in MANDATORY:
        if name == "assignee" and allow_unassigned:
            continue
        missing = absent(c(f"v_{name}"))
        if name in PEOPLE:
            missing = missing | absent(c(f"o_{name}")["name"])
        reason = reason.when(missing, F.lit(f"missing:{name}"))
    bad_link = F.coalesce(
        F.exists(
            "a_links",
            lambda l: present(l["v_out"])
            & (
                absent(l["v_type"])
                | (
                    F.coalesce(as_string(l["o_type"]["outward"]) == F.lit(link_type), F.lit(False))
                    & absent(l["o_out"]["key"])
                )
            ),
        ),
        F.lit(False),
    )
    bad_date = F.lit(False)
    for name in DATE_FIELDS:
        v = c(f"v_{name}")
        bad_date = bad_date | (present(v) & date_prefix(as_string(v)).isNull())
    return reason.when(bad_link, F.lit("bad_link")).when(bad_date, F.lit("bad_date"))


def _typed_fields() -> list:
    """The issue key and the fourteen requested fields, typed; everything else is dropped."""
    c = F.col
    cols = [as_string(c("v_key")).alias("key")]
    for name in REQUESTED_COLUMNS[1:]:
        if name in TYPED:
            cols.append(F.try_variant_get(c(f"v_{name}"), "$", TYPED[name]).alias(name))
        elif name == "labels":
            cols.append(F.try_variant_get(c("v_labels"), "$", "array<string>").alias(name))
        elif name == "issuelinks":
            cols.append(F.try_variant_get(c("v_issuelinks"), "$", LINK_TYPE).alias(name))
        else:
            cols.append(as_string(c(f"v_{name}")).alias(name))
    return cols


def latest_page_versions(elements: DataFrame) -> DataFrame:
    """Keep the elements of the latest readable version of each page, and its failures, one copy each.

    One shuffle on the page key: the window finds the page's latest fetch time, and the
    de-duplication of identical copies reuses the same partitioning.
    """
    page = Window.partitionBy(*PAGE_KEY)
    latest = elements.withColumn("_latest", F.max(F.when(F.col("readable"), F.col("fetched_at"))).over(page))
    counts = (F.col("fetched_at") == F.col("_latest")) & F.col("pos").isNotNull()
    return latest.where(counts | ~F.col("readable")).drop("_latest", "readable").dropDuplicates(
        [*PAGE_KEY, "fetched_at", "pos"]
    )


def issue_elements(pages: DataFrame, runs: DataFrame, allow_unassigned: bool = False,
                   raw: str = "rejected", link_type: str = BUG_LINK_TYPE) -> DataFrame:
    """One row per issue element of the latest readable version of every landed page; see
    `landed_elements` for the columns."""
    answered = landed_elements(pages.where(F.col("error").isNull()), runs, allow_unassigned, raw, link_type, failures=False)
    return answered.where(F.col("pos").isNotNull())


def landed_elements(pages: DataFrame, runs: DataFrame, allow_unassigned: bool = False, raw: str = "rejected",
                    link_type: str = BUG_LINK_TYPE, failures: bool = True) -> DataFrame:
    """The issue elements of the latest readable version of every landed page, and one row without a
    position for every landed page that failed, all from one reading of the bodies.

    The reject_reason of a failed page is fetch_error (raw holds the error text) or bad_page (raw holds
    the body).  Without `failures` its texts are left out.

    Columns: run_id, member_pos, member, start_at, fetched_at, pos, issue_key, reject_reason,
    raw (element JSON text: for every element with raw='all', for rejected ones with
    raw='rejected', never with raw='none') and the typed requested fields.

    `runs` supplies each run's problem-type field id.  It is joined on run_id before parsing;
    Spark broadcasts it only when its measured size is under the broadcast threshold.
    """
    fields = runs.select("run_id", "problem_field")
    parsed = page_issues(pages.join(fields, "run_id", "left"))
    failure = F.when(F.col("error").isNotNull(), F.struct(F.lit("fetch_error").alias("reason"), F.col("error").alias("raw")))
    failure = failure.when(F.col("issues").isNull(), F.struct(F.lit("bad_page").alias("reason"), F.col("body").alias("raw")))
    x = _explode_elements(parsed.select(
        "*", F.col("issues").isNotNull().alias("readable"),
        (failure if failures else F.lit(None).cast("struct<reason: string, raw: string>")).alias("failure"),
    ))
    reason = _reject_reason(allow_unassigned, link_type)
    if raw == "all":
        raw_text = F.col("text")
    elif raw == "rejected":
        raw_text = F.when(F.col("reason").isNotNull(), F.col("text"))
    else:
        raw_text = F.lit(None).cast("string")
    x = x.select("*", reason.alias("reason"))
    out = x.select(
        *PAGE_KEY,
        "member",
        "fetched_at",
        "readable",
        "pos",
        F.when(F.col("m").isNotNull(), as_string(F.col("v_key"))).alias("issue_key"),
        F.when(F.col("readable"), F.col("reason")).otherwise(F.col("failure.reason")).alias("reject_reason"),
        F.when(F.col("readable"), raw_text).otherwise(F.col("failure.raw")).alias("raw"),
        *_typed_fields(),
    )
    return latest_page_versions(out)


def accepted(elements: DataFrame) -> DataFrame:
    return elements.where(F.col("reject_reason").isNull())


def select_requested_fields(elements: DataFrame) -> DataFrame:
    """Accepted elements reduced to their key and the fourteen requested fields, typed, with
    their arrival and the searched member; everything else the server sent is dropped."""
    return accepted(elements).select("run_id", "member_pos", "start_at", "pos", "member", *REQUESTED_COLUMNS)


def flatten(elements: DataFrame, link_type: str = BUG_LINK_TYPE) -> DataFrame:
    """Accepted elements as flat ticket records; people and project stay id-name pairs."""
    def person(name):
        p = F.col(name)
        return F.when(p.isNotNull(), id_name_pair(p["name"], p["displayName"])).alias(name)

    return accepted(elements).select(
        "run_id",
        "member_pos",
        "start_at",
        "pos",
        "member",
        F.col("key").alias("ticket_id"),
        F.col("issuetype.name").alias("ticket_type"),
        F.col("status.name").alias("ticket_status"),
        person("creator"),
        person("assignee"),
        person("reporter"),
        empty_array_to_null(F.col("labels")).alias("labels"),
        date_prefix(F.col("created")).alias("created_date"),
        date_prefix(F.col("due")).alias("due_date"),
        date_prefix(F.col("updated")).alias("updated_date"),
        date_prefix(F.col("resolutiondate")).alias("resolved_date"),
        F.col("project"),
        default_resolution(F.col("resolution")).alias("resolution"),
        outward_link_keys(F.col("issuelinks"), link_type).alias("issuelinks"),
        F.col("problem.value").alias("problem_type"),
    )


def ticket_rows(flat: DataFrame) -> DataFrame:
    """The fifteen loaded columns in stored-table order, with the arrival columns in front and
    the searched member (used by checks of the server's filtering) behind."""
    return flat.select(
        *ARRIVAL,
        "ticket_id",
        "ticket_type",
        "ticket_status",
        F.col("creator.id").alias("creator"),
        F.col("assignee.id").alias("assignee"),
        F.col("reporter.id").alias("reporter"),
        "labels",
        "created_date",
        "due_date",
        "updated_date",
        "resolved_date",
        "resolution",
        "issuelinks",
        "problem_type",
        F.col("project.name").alias("project"),
        "member",
    )


def unpivot_people(elements: DataFrame) -> DataFrame:
    """Three rows per accepted element: its creator, assignee and reporter, as sent.

    A single generator over an array of three structs, so the elements are scanned once."""
    roles = F.array(
        *[
            F.struct(
                F.lit(r).alias("role"),
                F.col(r)["name"].alias("employee_id"),
                F.col(r)["displayName"].alias("employee_name"),
            )
            for r in PEOPLE
        ]
    )
    return accepted(elements).select(*ARRIVAL, F.inline(roles))


def distinct_pairs(people: DataFrame) -> DataFrame:
    """Distinct (employee_id, employee_name) pairs; partial aggregation collapses repeats map-side."""
    return people.select("employee_id", "employee_name").distinct()
