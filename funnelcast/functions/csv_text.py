"""Expressions for parsing and formatting individual CSV lines and fields.

Spark's built-in CSV functions require one schema for all rows and tolerate malformed quoting. Uploads have
different headers and malformed lines must be detected, so lines are validated against RFC 4180 with regexes instead.
"""

from funnelcast.functions.sql import text
from funnelcast.functions.states import finite_or_null

# Possessive quantifiers keep matching linear-time and prevent stack overflows on long fields.
FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
LINE_PATTERN = rf"\A(?:{FIELD_PATTERN})(?:,(?:{FIELD_PATTERN}))*+\z"
RECORD_PATTERN = r'((?:"[^"]*+"|[^"\n]++)*+)\n'
INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"

# Accepted boolean literals for flags and labels in uploads.
FALSE_LITERALS = ("0", "0.0", "False")
TRUE_LITERALS = ("1", "1.0", "True")


def plain_fields(line: str) -> str:
    """Split a line on every comma, ignoring quoting."""
    return f"split({line}, ',', -1)"


def quoted_fields(line: str) -> str:
    """Parse a line into unquoted fields, or null if it is empty or has malformed quoting."""
    raw_fields = (
        f"regexp_extract_all(concat({line}, ','), {text(f'({FIELD_PATTERN}),')}, 1)"
    )
    unquote = """f -> IF(startswith(f, '"'), replace(substr(f, 2, length(f) - 2), '""', '"'), f)"""
    return f"""CASE
        WHEN {line} = '' THEN NULL
        WHEN NOT contains({line}, '"') THEN {plain_fields(line)}
        WHEN {line} RLIKE {text(LINE_PATTERN)} THEN transform({raw_fields}, {unquote})
    END"""


def to_csv_field(value: str) -> str:
    """Format a string as a CSV field, quoting only when needed. Null becomes an empty field."""
    special_chars = text(r'[",\r\n]')
    return f"""IF({value} RLIKE {special_chars}, concat('"', replace({value}, '"', '""'), '"'), coalesce({value}, ''))"""


def parse_flag(field: str) -> str:
    """Parse a boolean literal as 0 or 1, or null if it is not recognized."""
    false_values, true_values = (
        ", ".join(map(text, literals)) for literals in (FALSE_LITERALS, TRUE_LITERALS)
    )
    return f"CASE WHEN {field} IN ({false_values}) THEN 0 WHEN {field} IN ({true_values}) THEN 1 END"


def parse_decimal(field: str) -> str:
    """Parse a field as a finite double, or null if invalid. Unlike a cast, this rejects ' 1', '1d' and 'NaN'."""
    return f"IF({field} RLIKE {text(DECIMAL_PATTERN)}, {finite_or_null(f'try_cast({field} AS DOUBLE)')}, NULL)"
