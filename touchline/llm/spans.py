"""Spans of text as arrays of structs with ``kind``, ``start`` and ``end``, from built-in functions alone.

Positions count code points from 0, and the end is exclusive.
"""

import operator

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    coalesce,
    concat,
    get,
    greatest,
    length,
    lit,
    regexp_extract_all,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    upper,
    when,
)

from touchline.llm.expressions import let, prefix_scan

_CONTEXT_CHARACTERS = 80
_CHUNK_SIZE = 1024


def find_matches(text: Column, pattern: str, kind: str) -> Column:
    """The leftmost non-overlapping matches of a pattern, each with its ``value`` and the text just ``before`` it.

    The pattern must not match the empty string.
    """

    def locate(values: Column, gaps: Column) -> Column:
        def span(end: Column, at: Column) -> Column:
            return struct(
                (end - length(get(values, at))).alias("start"),
                end.alias("end"),
                lit(kind).alias("kind"),
                get(values, at).alias("value"),
                right(get(gaps, at), lit(_CONTEXT_CHARACTERS)).alias("before"),
            )

        advances = transform(
            values, lambda value, at: length(get(gaps, at)) + length(value)
        )
        return transform(prefix_scan(advances, operator.add), span)

    def locate_any(values: Column) -> Column:
        located = let(split(text, pattern), lambda gaps: locate(values, gaps))
        return when(size(values) > 0, located).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), locate_any)


def drop_overlapping(spans: Column, kind: str) -> Column:
    """The spans in order of their start, without those of one kind that overlap any other."""

    def keep(ordered: Column, reach: Column) -> Column:
        def stays(span: Column, at: Column) -> Column:
            overlaps = (get(reach, at - 1) > span["start"]) | (
                get(ordered, at + 1)["start"] < span["end"]
            )
            return (span["kind"] != kind) | ~overlaps.eqNullSafe(True)

        return F.filter(ordered, stays)

    return let(
        sort_array(spans),
        lambda ordered: let(
            _running_max_end(ordered), lambda reach: keep(ordered, reach)
        ),
    )


def mask_spans(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind, as in ``[EMAIL]``. Spans that overlap share one mark."""

    def rebuild(chunks: Column, ordered: Column, reach: Column) -> Column:
        def piece(span: Column, at: Column) -> Column:
            covered = coalesce(get(reach, at - 1), lit(0))
            marked = concat(
                _chunked_substring(chunks, covered, span["start"]),
                lit("["),
                upper(span["kind"]),
                lit("]"),
            )
            return when(span["start"] >= covered, marked)

        tail = substr(text, coalesce(array_max(reach), lit(0)) + 1)
        return concat(array_join(transform(ordered, piece), ""), tail)

    by_start = transform(
        spans,
        lambda span: struct(
            *(span[name].alias(name) for name in ("start", "end", "kind"))
        ),
    )
    return let(
        regexp_extract_all(text, lit(f"(?s).{{1,{_CHUNK_SIZE}}}"), 0),
        lambda chunks: let(
            sort_array(by_start),
            lambda ordered: let(
                _running_max_end(ordered), lambda reach: rebuild(chunks, ordered, reach)
            ),
        ),
    )


def _running_max_end(ordered: Column) -> Column:
    """For each span, the furthest end among it and those before it."""
    return prefix_scan(ordered["end"], greatest)


def _chunked_substring(chunks: Column, start: Column, end: Column) -> Column:
    """A substring of a text in chunks. Taking it from the text itself would count characters from the beginning."""
    touched = sequence(
        (start / _CHUNK_SIZE).cast("int"), (end / _CHUNK_SIZE).cast("int")
    )
    stretch = array_join(transform(touched, lambda at: get(chunks, at)), "")
    return substr(stretch, start % _CHUNK_SIZE + 1, end - start)
