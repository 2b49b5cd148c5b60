"""Column expressions for text and arrays derived from it. All run in near-linear time in the text length."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    expr,
    get,
    length,
    lit,
    make_valid_utf8,
    regexp_count,
    size,
    transform,
    when,
)


def text_or_empty(text: Column | str) -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return coalesce(make_valid_utf8(text), lit(""))


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return regexp_count(text_or_empty(text), lit(r"[^\x20\x09-\x0D]+")).cast("long")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row rather than once per array element in ``body``."""
    return transform(F.array(value), lambda x: body(x))[0]


def count_below(sorted_array: Column, value: Column) -> Column:
    """Count the elements of an ascending array that are less than ``value``, using binary search."""

    def advance(count: Column, stride: Column) -> Column:
        return when(
            get(sorted_array, count + stride - 1) < value, count + stride
        ).otherwise(count)

    return aggregate(_strides(sorted_array), lit(0), advance)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan in a logarithmic number of passes (Hillis and Steele, 1986).

    ``combine`` must be associative and commutative.
    """

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(get(acc, i - stride), x)).otherwise(
                x
            ),
        )

    return let(values, lambda initial: aggregate(_strides(initial), initial, scan_step))


def _strides(array: Column) -> Column:
    """Return the powers of two up to the array's size, in descending order."""
    bit_length = length(F.bin(size(array)))
    powers = expr(f"array({', '.join(str(2**bit) for bit in reversed(range(31)))})")
    return F.slice(powers, -bit_length, bit_length)
