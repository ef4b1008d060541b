"""Column -> Column building blocks. All are built-in Spark expressions (no Python UDFs)."""

from ticketlake.functions.columns import (
    array_text,
    date_prefix,
    default_resolution,
    empty_array_to_null,
    id_name_pair,
    outward_link_keys,
    search_text_escape,
    values_differ,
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
)
