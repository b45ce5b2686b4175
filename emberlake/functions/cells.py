"""Parsers for raw string cells. Unparseable values return null; none of these expressions raises an error.

Each function takes the name of a string column. They are applied to dozens of columns per plan, so they are
built as SQL strings, which need one JVM call instead of one per operator.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    expr,
    lit,
    timestamp_add,
    try_to_timestamp,
    unix_micros,
    when,
)

from emberlake.schemas import NULL_TOKENS, quoted

# Spark's casts also accept "15f", "inf" or "2023", so values are validated with a regex before casting.
# Possessive quantifiers prevent backtracking, keeping matching linear on long free-text values.
_SPACE = r"\p{IsWhite_Space}"
_DECIMAL = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_NUMBER = rf"\A\s*+{_DECIMAL}\s*+\z"
_SHORT_INTEGER = r"\A\s*+[+-]?\d{1,18}+\s*+\z"
_PADDED_INTEGER = r"\A0*([1-9]\d*+|0)(?:\.0)?\z"
_POINT = rf"\A[^(]*+\({_SPACE}*+({_DECIMAL}){_SPACE}++({_DECIMAL})(?![^(){_SPACE}])"

_YEAR = r"(?!0000)\d{4}"
_ISO_TIME = rf"\A{_YEAR}-\d\d-\d\d(?:[T ]\d\d:\d\d:\d\d(?:\.\d{{1,6}})?)?\z"
_SLASH_DATE = rf"\A(?:{_YEAR}/\d\d?/\d\d?|\d\d?/\d\d?/{_YEAR})"
_SLASH_TIME = (
    rf"{_SLASH_DATE}(?: \d\d?:\d\d:\d\d| (?:0?[1-9]|1[0-2]):\d\d:\d\d [AP]M)?\z"
)
_YEAR_LAST = r"\A(\d\d?/\d\d?)/(\d{4})"

# Datetime patterns are tokenized into repeated letters, quoted literals and separators.
# Field widths are checked by regex because Spark would accept any number of digits.
_PATTERN_PART = re.compile(r"(?P<letter>[A-Za-z])(?P=letter)*|'[^']*'|.")
_PATTERN_DIGITS = {
    "yyyy": _YEAR,
    **{letter * n: rf"\d{{{n},2}}" for letter in "MdHhms" for n in (1, 2)},
}

_TOKENS = ", ".join(f"'{token}'" for token in NULL_TOKENS)


def _value(name: str) -> str:
    return f"IF({quoted(name)} IN ('', {_TOKENS}), NULL, {quoted(name)})"


def value(name: str) -> Column:
    """Return the raw value, or null if it is an empty string or a null token."""
    return expr(_value(name))


def is_null_token(name: str) -> Column:
    """Check whether the value is one of ``NULL_TOKENS``."""
    return expr(f"{quoted(name)} IN ({_TOKENS})")


def is_blank(name: str) -> Column:
    """Check whether the value is non-empty and contains only Unicode whitespace."""
    return expr(rf"{quoted(name)} RLIKE r'\A{_SPACE}++\z'")


def non_blank_values(*names: str) -> Column:
    """Return an array of the values that are neither missing nor blank, in argument order."""
    return expr(
        f"filter(array({', '.join(map(_value, names))}), cell -> cell RLIKE r'[^{_SPACE}]')"
    )


def identifier(name: str) -> Column:
    """Strip leading zeros and the spreadsheet ".0" suffix from numeric IDs. Non-numeric IDs are unchanged."""
    col = quoted(name)
    return expr(f"""IF(startswith({col}, '0') OR endswith({col}, '.0'),
               regexp_replace({col}, r'{_PADDED_INTEGER}', '$1'), {_value(name)})""")


def is_short_integer(name: str) -> Column:
    """Check whether the value is an integer of at most 18 digits, which always fits in a bigint."""
    return expr(f"{quoted(name)} RLIKE r'{_SHORT_INTEGER}'")


def number(name: str) -> Column:
    """Parse a finite double from ASCII digits with an optional sign, decimal point and exponent."""
    col = quoted(name)
    parsed = f"try_cast({col} AS double)"
    return expr(
        f"IF({col} RLIKE r'{_NUMBER}' AND abs({parsed}) < double('inf'), {parsed}, NULL)"
    )


def whole_number(name: str) -> Column:
    """Parse the value as a bigint, truncating any fraction toward zero."""
    col = quoted(name)
    parsed = f"try_cast({col} AS double)"
    return expr(
        f"""CASE WHEN {col} RLIKE r'{_SHORT_INTEGER}' THEN try_cast({col} AS bigint)
                 WHEN {col} RLIKE r'{_NUMBER}' AND {parsed} < pow(2, 63) THEN try_cast({parsed} AS bigint) END"""
    )


def time(name: str, formats: Sequence[str] = ()) -> Column:
    """Parse the value as a wall-clock timestamp (``timestamp_ntz``).

    Supports ISO dates and timestamps, and ``yyyy/M/d`` or ``M/d/yyyy`` with a 24-hour or AM/PM time. The format
    is detected per value and no time zone is applied, so times in a DST gap, such as 02:30, are preserved.
    Values that fail to parse fall back to the Spark datetime patterns in ``formats``, tried in order.
    """
    col = quoted(name)
    iso_string = (
        f"translate(regexp_replace({col}, r'{_YEAR_LAST}', '$2/$1'), '/APM', '-')"
    )
    am_pm_offset = f"IF(endswith({col}, 'M'), int(endswith({col}, 'PM')) - int(contains({col}, ' 12:')), 0)"
    parsed = expr(
        f"""CASE WHEN {col} RLIKE r'{_ISO_TIME}' THEN try_cast({col} AS timestamp_ntz)
                 WHEN {col} RLIKE r'{_SLASH_TIME}'
                 THEN try_cast({iso_string} AS timestamp_ntz) + make_dt_interval(0, 12 * {am_pm_offset}) END"""
    )
    return coalesce(
        parsed, *(_parse_time_with_format(F.col(col), pattern) for pattern in formats)
    )


def _parse_time_with_format(col: Column, pattern: str) -> Column:
    """Parse the value as UTC to avoid DST gaps, then convert it to ``timestamp_ntz``."""

    def token_to_regex(match: re.Match) -> str:
        if not match["letter"]:
            return re.escape(match[0].strip("'") or "'")
        return _PATTERN_DIGITS.get(match[0], ".+?")

    matches_format = col.rlike(rf"\A{_PATTERN_PART.sub(token_to_regex, pattern)}\z")
    utc_timestamp = try_to_timestamp(concat(col, lit(" Z")), lit(f"{pattern} X"))
    epoch = expr("TIMESTAMP_NTZ '1970-01-01'")
    return when(
        matches_format, timestamp_add("MICROSECOND", unix_micros(utc_timestamp), epoch)
    )


def point(name: str) -> Column:
    """Parse ``struct(longitude, latitude)`` from the two numbers after the first opening parenthesis."""
    # The second regex alternative consumes non-point values, so one match both validates and extracts.
    coordinates = rf"regexp_replace({quoted(name)}, r'(?s){_POINT}.*+|.++', '$1 $2')"
    parsed = f"""transform(array({coordinates}), pair -> IF(pair = ' ', NULL, named_struct(
        'longitude', try_cast(substring_index(pair, ' ', 1) AS double),
        'latitude', try_cast(substring_index(pair, ' ', -1) AS double))))"""
    return expr(
        f"get(filter({parsed}, p -> greatest(abs(p.longitude), abs(p.latitude)) < double('inf')), 0)"
    )
