"""Parse CSV text into records and fields using non-backtracking regular expressions.

Quoted fields may span lines and escape quotes by doubling them. Backslashes, whitespace and quotes
inside unquoted fields are treated as literal characters.
"""

from __future__ import annotations

from inkgrade.functions import text
from inkgrade.functions.sql import Sql, literal

_QUOTED_BODY = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_BODY}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"({_FIELD}(?:,{_FIELD})*+)(?:\r?\n|\z)"
_QUOTED_FIELD = rf'(?s)\A"({_QUOTED_BODY})"?+(.*+)'
_UNCLOSED_FIELD = rf'\A"{_QUOTED_BODY}\z'


def records(content: Sql) -> Sql:
    """Split the contents of a file into records, without line terminators."""
    return text.find_matches(content, _RECORD, group=1)


def split_raw_fields(record: Sql) -> Sql:
    """Split a record into raw fields, preserving quotes."""
    return text.find_matches(f"concat(',', {record})", f",({_FIELD})", group=1)


def has_unclosed_quote(raw_field: Sql) -> Sql:
    """Check whether a field has an opening quote but no closing quote."""
    return text.has_match(raw_field, _UNCLOSED_FIELD)


def unquote_fields(raw_fields: Sql) -> Sql:
    """Strip enclosing quotes and unescape doubled quotes in the output of ``split_raw_fields``."""
    quoted_body, suffix = (
        f"regexp_extract(f, {literal(_QUOTED_FIELD)}, {group})" for group in (1, 2)
    )
    unquoted = f"""concat(replace({quoted_body}, '""', '"'), {suffix})"""
    return f"""transform({raw_fields}, f -> if(startswith(f, '"'), {unquoted}, f))"""


def values(record: Sql) -> Sql:
    """Parse a record into an array of unquoted field values."""
    return unquote_fields(split_raw_fields(record))
