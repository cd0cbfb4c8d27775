"""Parse CSV lines into typed cells.

Spark's CSV reader repairs malformed quoting, supports only one null marker and reads ``1,000`` as a number. Incoming
files need stricter parsing: malformed lines must be rejected, and ambiguous values must be set to null and counted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from stayledger.functions.text import strip
from stayledger.schemas import AMOUNT, DATE, INT, TIMESTAMP_NTZ, LONG, TEXT, Field

# Cell values that are parsed as null.
NULL_MARKERS = ("NULL", "null", "")

# Matches a field and its trailing comma. Possessive quantifiers keep matching linear in the line length.
_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|(?!")[^,]*+),'

# Accepted formats for each type. Slash-separated dates are MM/dd/yyyy.
_INTEGER_PATTERN = r"[+-]?\d++"
_DATE_PATTERN = r"(?:(?!0000)\d{4}-\d\d-\d\d|\d\d/\d\d/(?!0000)\d{4})"
_TYPE_PATTERNS = {
    LONG: _INTEGER_PATTERN,
    INT: _INTEGER_PATTERN,
    AMOUNT: _INTEGER_PATTERN + r"(?:\.\d++)?",
    DATE: _DATE_PATTERN,
    TIMESTAMP_NTZ: _DATE_PATTERN + r"(?:[ T]\d\d:\d\d(?::\d\d(?:\.\d{1,6})?)?)?",
}


def split_fields(line: Column) -> Column:
    """Split ``line`` into fields, preserving quotes. Return null if the quoting is malformed."""
    fields = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_FIELD_PATTERN), 1)
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        is_well_formed(line), fields
    )


def is_well_formed(line: Column) -> Column:
    """Check whether every quoted field in ``line`` ends with a quote and escapes inner quotes by doubling them."""
    return F.concat(line, F.lit(",")).rlike(rf"\A(?:{_FIELD_PATTERN})*+\z")


def has_unclosed_quote(line: Column) -> Column:
    """Check whether ``line`` is well-formed except for a missing closing quote in its last field."""
    return line.rlike(rf'\A(?:{_FIELD_PATTERN})*+"(?:[^"]++|"")*+\z')


def unquoted(field: Column) -> Column:
    """Strip the enclosing quotes from a well-formed field and unescape its inner quotes."""
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def is_null_marker(cell: Column) -> Column:
    """Check whether an unquoted cell is one of ``NULL_MARKERS``."""
    return cell.isin(*NULL_MARKERS)


def parse_timestamp(cell: Column, date_formats: Sequence[str]) -> Column:
    """Parse an unquoted cell as local time using the first matching Spark pattern in ``date_formats``, else null."""
    text = F.trim(cell)
    patterns = map(F.lit, date_formats)
    # Use try_to_timestamp only to test for a match, because its result depends on the session time zone.
    candidates = (
        F.when(F.try_to_timestamp(text, fmt).isNotNull(), F.to_timestamp_ntz(text, fmt))
        for fmt in patterns
    )
    return F.coalesce(*candidates, F.lit(None).cast(TIMESTAMP_NTZ))


def parse_cell(cell: Column, field: Field, date_formats: Sequence[str] = ()) -> Column:
    """Parse an unquoted cell as the type of ``field``. Return null for null markers and invalid values.

    ``date_formats`` are fallbacks for dates and timestamps that match none of the standard formats.
    """
    if date_formats and field.kind in (DATE, TIMESTAMP_NTZ):
        return F.coalesce(
            parse_cell(cell, field),
            parse_timestamp(cell, date_formats).cast(field.kind),
        )
    if field.kind == TEXT:
        return F.when(~is_null_marker(cell), strip(cell) if field.trimmed else cell)
    text = cell
    if field.kind in (DATE, TIMESTAMP_NTZ):
        iso_text = F.regexp_replace(cell, r"(\d\d)/(\d\d)/(\d{4})", "$3-$1-$2")
        text = F.when(cell.contains("/"), iso_text).otherwise(cell)
    return F.when(
        cell.rlike(rf"\A *+{_TYPE_PATTERNS[field.kind]} *+\z"),
        text.try_cast(field.kind),
    )
