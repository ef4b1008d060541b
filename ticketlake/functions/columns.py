"""Scalar column functions of the ticket model."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ticketlake.schemas import BUG_LINK_TYPE, DEFAULT_RESOLUTION


def date_prefix(text: Column) -> Column:
    """The date written in the first ten characters of a timestamp text.

    No time-zone conversion: '2021-01-01T00:30:00.000+0700' is 2021-01-01 even though its UTC
    instant falls on 2020-12-31.  Text whose first ten characters are not a valid yyyy-MM-dd date
    gives null (use it to detect bad dates before loading).
    """
    return F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd")


def empty_array_to_null(arr: Column) -> Column:
    """Stored arrays are never empty: an empty array becomes null."""
    return F.when(F.size(arr) > 0, arr)


def default_resolution(resolution: Column, default: str = DEFAULT_RESOLUTION) -> Column:
    """The resolution's name, or the default when there is no resolution object at all.

    The test is on the object, not its name: a resolution whose name is null stays null.
    """
    return F.when(resolution.isNull(), F.lit(default)).otherwise(resolution.getField("name"))


def outward_link_keys(links: Column, link_type: str = BUG_LINK_TYPE) -> Column:
    """Keys of outward links of exactly the given type, in order with repeats, or null when none.

    A link counts only with a non-null outwardIssue and a type.outward equal to link_type
    (case-sensitive).  Runs as array expressions on the row: no explode, no shuffle.
    """
    kept = F.filter(
        links,
        lambda link: link.getField("outwardIssue").isNotNull()
        & (link.getField("type").getField("outward") == F.lit(link_type)),
    )
    return empty_array_to_null(F.transform(kept, lambda link: link.getField("outwardIssue").getField("key")))


def id_name_pair(id_col: Column, name_col: Column) -> Column:
    return F.struct(id_col.alias("id"), name_col.alias("name"))


def array_text(arr: Column) -> Column:
    """An array of strings as compact JSON text such as ["a","b"]; null stays null."""
    return F.when(arr.isNotNull(), F.to_json(arr))


def values_differ(a: Column, b: Column) -> Column:
    """Exact inequality where null equals null; arrays compare element by element."""
    return ~a.eqNullSafe(b)


def search_text_escape(value: Column) -> Column:
    """Escape backslashes and double quotes for use inside a quoted search-text literal."""
    return F.regexp_replace(F.regexp_replace(value, r"\\", r"\\\\"), '"', r'\\"')


# Unicode white space, as Python's str.isspace() sees it: the Unicode White_Space characters
# plus the four ASCII information separators.
_SPACE = r"[\s\x{1c}-\x{1f}]"


def strip_space(text: Column) -> Column:
    """Text with leading and trailing Unicode white space removed (not only the ASCII space)."""
    return F.regexp_replace(text, rf"(?U)^{_SPACE}+|{_SPACE}+$", "")
