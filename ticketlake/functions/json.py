"""Search responses as JSON: the response's issues as texts, and type tests over VARIANT values.

Each issue is parsed on its own, so that neither a malformed issue nor a response of any length
costs the other issues of its page.  Issues become VARIANT values, which keeps every JSON type, so a field can be
tested for being absent, null, an object, an array or a string before it is read.  Reading a
field through a typed schema instead would silently turn a number into text or a wrong type into
null, which would hide malformed issues.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A member name that no response has.
AFTER_BODY = "ticketlake_end_of_body"


def parse_response(body: Column) -> Column:
    """struct<issues: array<string>, total: string> of a response that is one JSON object, else null.

    issues is null unless the object holds an array of that name.  The body is read as a member of a larger
    object, and counts only if that object's last member is found right behind it."""
    closed = F.concat(F.lit('{"page":'), body, F.lit(f',"{AFTER_BODY}":1}}'))
    parsed = F.from_json(closed, f"page struct<issues: array<string>, total: string>, {AFTER_BODY} int")
    return F.when(parsed[AFTER_BODY] == 1, parsed["page"])


def issue_texts(body: Column, issues: Column) -> Column:
    """The JSON text of each element of a parsed response's issues.

    Parsing has taken the quotes off elements that are strings.  Where there may be any, the types
    are read from the whole body."""
    strings = F.exists(issues, lambda x: x.isNull() | ~x.startswith("{")) | body.contains('"{')
    typed = F.try_variant_get(F.try_parse_json(body), "$.issues", "array<variant>")
    return F.coalesce(F.when(strings, F.transform(typed, lambda x: F.to_json(x))), issues)


def absent(v: Column) -> Column:
    """True when a value is absent (SQL null) or a JSON null; the two are treated alike."""
    return v.isNull() | F.coalesce(F.is_variant_null(v), F.lit(False))


def present(v: Column) -> Column:
    return ~absent(v)


def as_object(v: Column, *members: str) -> Column:
    """The named members of a JSON object as a struct of VARIANTs, or null for any other value."""
    return F.try_variant_get(v, "$", f"struct<{', '.join(f'{m}: variant' for m in members)}>")


def as_array(v: Column) -> Column:
    """The value as an array of VARIANT, or null when it is not a JSON array."""
    return F.try_variant_get(v, "$", "array<variant>")


def as_string(v: Column) -> Column:
    """The value as text when it is a JSON string, else null (numbers are not converted)."""
    return F.when(is_string(v), F.variant_get(v, "$", "string"))


def is_string(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v) == F.lit("STRING"), F.lit(False))


def wrong_type(v: Column, type_test) -> Column:
    """True when the value is present but fails its type test."""
    return present(v) & ~type_test(v)
