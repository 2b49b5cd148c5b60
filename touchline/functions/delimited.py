"""Column expressions for parsing semicolon-delimited lines.

Spark's CSV reader is lenient: it accepts unclosed quotes and parses ``1d`` or ``Infinity`` as numbers.
Such input must be rejected, so lines are split and cast with these expressions instead.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    left,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    when,
)
from pyspark.sql.types import DataType, DoubleType, LongType, StringType

from touchline.functions.values import is_finite

SEPARATOR = ";"
QUOTE = '"'
# Field values that are parsed as null.
NULL_MARKERS = ("", "NA", "NaN")

# Possessive quantifiers keep matching linear and avoid stack overflows on long free-text fields.
_ANY_FIELD = r'(?:[^;"]++|"[^"]*+")*+'
_QUOTED_FIELD = r'(?:"[^"]*+")++'
# Numbers use ASCII digits, with an optional sign and surrounding spaces.
_NUMBER_PATTERNS = {
    LongType(): r" *+[+-]?+[0-9]++ *+",
    DoubleType(): r" *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+",
}
# These formats cover nearly all fields. They cannot overflow, and match several times faster than the full patterns.
_FAST_PATH_PATTERNS = {
    LongType(): "[0-9]{0,18}+",
    DoubleType(): r"[0-9]{1,18}+(?:\.[0-9]*+)?+",
    StringType(): '[^;"]*+',
}
# Without an exponent, a number of up to 18 digits is always in range.
_SHORT_DIGITS = "(?<![0-9])[0-9]{1,18}+(?![0-9])"
_EXPONENT = "[eE][+-]?[0-9]"


def _full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def strip_carriage_return(line: Column) -> Column:
    """Remove the trailing carriage return left by a CRLF line ending."""
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def strip_byte_order_mark(line: Column) -> Column:
    """Remove the byte order mark (BOM) that some editors write at the start of a file."""
    return when(line.startswith("\N{BYTE ORDER MARK}"), substr(line, lit(2))).otherwise(
        line
    )


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if a quote is unclosed."""
    quotes_balanced = regexp_count(line, lit(QUOTE)) % 2 == 0
    quoted_fields = regexp_extract_all(
        concat(line, lit(SEPARATOR)), lit(f"({_ANY_FIELD}){SEPARATOR}")
    )
    return when(~line.contains(QUOTE), split(line, SEPARATOR)).when(
        quotes_balanced, quoted_fields
    )


def to_line_template(line: Column) -> Column:
    """Normalize short digit runs to 0, preserving field types, so that most lines in a file share a template."""
    return when(line.rlike(_EXPONENT), line).otherwise(
        regexp_replace(line, _SHORT_DIGITS, "0")
    )


def matches_fast_path(line: Column, types: Sequence[DataType]) -> Column:
    """Apply a fast check that accepts most valid lines and never accepts a malformed one."""
    return _full_match(
        line, SEPARATOR.join(_FAST_PATH_PATTERNS[data_type] for data_type in types)
    )


def matches_types(line: Column, types: Sequence[DataType]) -> Column:
    """Check that every field is well-formed for its type or missing, matching the whole line at once."""

    def build_field_pattern(data_type: DataType) -> str:
        if data_type == StringType():
            return _ANY_FIELD
        unquoted = "|".join([_NUMBER_PATTERNS[data_type], *NULL_MARKERS])
        return f'(?:{unquoted}|"(?:{unquoted})")'

    return matches_fast_path(line, types) | _full_match(
        line, SEPARATOR.join(map(build_field_pattern, types))
    )


def field_text(field: Column) -> Column:
    """Unquote a field, returning null if it is one of ``NULL_MARKERS``."""
    unquoted = replace(
        substr(field, lit(2), length(field) - 2), lit(QUOTE * 2), lit(QUOTE)
    )
    markers = [*NULL_MARKERS, *(QUOTE + marker + QUOTE for marker in NULL_MARKERS)]
    return (
        when(field.isin(markers), lit(None))
        .when(field.startswith(QUOTE) & _full_match(field, _QUOTED_FIELD), unquoted)
        .otherwise(field)
    )


def number_text(field: Column) -> Column:
    """Unquote a numeric field. A cheaper alternative to ``field_text`` for lines that pass ``matches_types``."""
    unquoted = replace(field, lit(QUOTE))
    return when(~unquoted.isin(*NULL_MARKERS), unquoted)


def try_cast_text(text: Column, data_type: DataType) -> Column:
    """Cast well-formed text to ``data_type``, returning null if the value is out of range."""
    value = text.try_cast(data_type)
    return when(is_finite(value), value) if data_type == DoubleType() else value


def is_valid_number(text: Column, data_type: DataType) -> Column:
    """Check whether arbitrary text is a well-formed number within the range of ``data_type``."""
    return (
        _full_match(text, _NUMBER_PATTERNS[data_type])
        & try_cast_text(text, data_type).isNotNull()
    )
