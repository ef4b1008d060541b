"""Fixed schemas and column lists shared by every job.

Schemas are always declared, never inferred: a field that happens to be null in one batch
would otherwise change type from one run to the next.
"""

from pyspark.sql.types import (
    ArrayType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# One landed search response: the page's lineage plus the raw response text.
LANDED_PAGE_SCHEMA = StructType(
    [
        StructField("run_id", LongType()),
        StructField("member_pos", IntegerType()),
        StructField("member", StringType()),
        StructField("start_at", IntegerType()),
        StructField("max_results", IntegerType()),
        StructField("fetched_at", TimestampType()),
        StructField("landed_at", TimestampType()),
        StructField("http_status", IntegerType()),
        StructField("body", StringType()),
        StructField("error", StringType()),
    ]
)

LANDED_PAGE_COLUMNS = [f.name for f in LANDED_PAGE_SCHEMA.fields]

# Rows that are equal in these columns are copies of one landed response.
LANDED_ROW_KEY = ["run_id", "member_pos", "start_at", "fetched_at"]

# A page of one member's search in one run.
PAGE_KEY = ["run_id", "member_pos", "start_at"]

# Position of one issue element: its page and its index within the page.  Sorting by these
# columns gives the order in which the rows were fetched, which decides upsert precedence.
ARRIVAL = ["run_id", "member_pos", "start_at", "pos"]

# The fields every search asks for, in request order; the site's problem-type custom field is
# appended per run.
REQUESTED_FIELDS = [
    "status",
    "issuetype",
    "creator",
    "assignee",
    "reporter",
    "labels",
    "created",
    "due",
    "updated",
    "resolutiondate",
    "project",
    "resolution",
    "issuelinks",
]

# The link type whose outward targets are stored on a ticket.
BUG_LINK_TYPE = "is bug of"

# Resolution stored when an issue has no resolution object.
DEFAULT_RESOLUTION = "Unresolved"

TICKET_SCHEMA = StructType(
    [
        StructField("ticket_id", StringType()),
        StructField("ticket_type", StringType()),
        StructField("ticket_status", StringType()),
        StructField("creator", StringType()),
        StructField("assignee", StringType()),
        StructField("reporter", StringType()),
        StructField("labels", ArrayType(StringType())),
        StructField("created_date", DateType()),
        StructField("due_date", DateType()),
        StructField("updated_date", DateType()),
        StructField("resolved_date", DateType()),
        StructField("resolution", StringType()),
        StructField("issuelinks", ArrayType(StringType())),
        StructField("problem_type", StringType()),
        StructField("project", StringType()),
    ]
)

TICKET_COLUMNS = [f.name for f in TICKET_SCHEMA.fields]

# Columns an upsert never changes once a ticket is stored.
KEPT_COLUMNS = ["creator", "created_date"]

# Columns an upsert overwrites, nulls included, in table order.
OVERWRITTEN_COLUMNS = [c for c in TICKET_COLUMNS if c != "ticket_id" and c not in KEPT_COLUMNS]

EMPLOYEE_SCHEMA = StructType(
    [StructField("employee_id", StringType()), StructField("employee_name", StringType())]
)

REJECT_SCHEMA = StructType(
    [
        StructField("run_id", LongType()),
        StructField("member_pos", IntegerType()),
        StructField("member", StringType()),
        StructField("start_at", IntegerType()),
        StructField("fetched_at", TimestampType()),
        StructField("pos", IntegerType()),
        StructField("reject_reason", StringType()),
        StructField("raw", StringType()),
    ]
)
