"""Strict parsing of CSV lines, decimal numbers and JSON objects.

Spark's built-in readers repair malformed quoting, accept ``NaN`` or ``1d`` as numbers and ignore
trailing content after a JSON value. Such input must be rejected when it feeds an emissions report.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    from_json,
    get,
    lit,
    md5,
    regexp_extract_all,
    regexp_like,
    replace,
    split,
    when,
)

# Matches one RFC 4180 field and its trailing comma, anchored to the previous match: an optional
# opening quote, the quoted or unquoted content, and the matching closing quote. Possessive
# quantifiers avoid backtracking and stack overflows on long lines.
_CSV_FIELD_PATTERN = r'\G("?+)((?<=")(?:[^"]++|"")*+|[^",]*+)\1,'
_DECIMAL_PATTERN = r"\A[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def split_lines(text: str) -> Column:
    """Split text on LF or CRLF line endings."""
    return split(replace(text, lit("\r\n"), lit("\n")), "\n")


def split_csv_fields(line: Column | str) -> Column:
    """Split a CSV line into fields plus a newline sentinel, stopping early on malformed quoting."""
    return regexp_extract_all(concat(line, lit(",\n,")), lit(_CSV_FIELD_PATTERN), 2)


def has_valid_quoting(fields: str) -> Column:
    """Check if :func:`split_csv_fields` reached the end-of-line sentinel."""
    return expr(f"try_element_at({fields}, -1) <=> chr(10)")


def get_csv_value(fields: str, position: str) -> Column:
    """Return the unescaped field at a 1-based position, or null if it is empty or missing."""
    field = f"try_element_at({fields}, {position})"
    return expr(f"""replace(nullif({field}, ''), '""', '"')""")


def parse_finite_decimal(text: str) -> Column:
    """Parse decimal or scientific notation as a finite double; return null for other input."""
    number = f"try_cast({text} AS DOUBLE)"
    finite = expr(f"CASE WHEN abs({number}) < double('inf') THEN {number} END")
    return when(regexp_like(text, lit(_DECIMAL_PATTERN)), finite)


def parse_json_object(text: str, fields: Sequence[str]) -> Column:
    """Parse ``fields`` into a struct of strings; null unless the text is exactly one JSON object.

    The text is wrapped in a two-element array, followed by a sentinel holding its MD5 digest. The
    sentinel is parsed intact only if the first element ends exactly where the text does.
    """
    digest = md5(text)
    wrapped = concat(lit("["), text, lit(',{"_digest":"'), digest, lit('"}]'))
    schema = ", ".join(f"`{name}`: string" for name in (*fields, "_digest"))
    parsed = from_json(wrapped, f"array<struct<{schema}>>", _STRICT_JSON_OPTIONS)
    return when(
        get(parsed, 1)["_digest"] == digest, get(parsed, 0).dropFields("_digest")
    )
