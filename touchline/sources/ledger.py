"""Track which lines a store has ingested, so that each is processed exactly once.

Lines are identified by file name and line number. The ledger is a bitmap with one bit per line and 64 bits per row.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, expr, zeroifnull

from touchline.operators.joins import filter_by_keys
from touchline.runtime import broadcast_if_small
from touchline.sources.store import Store

_LEDGER_SCHEMA = "file_name string, word bigint, bits bigint"
_WORD = "shiftright(line_no, 6)"
_BIT = "shiftleft(1L, int(line_no & 63))"


def build_ledger_entries(lines: DataFrame) -> DataFrame:
    """Build the ledger rows for ``lines``, to be committed together with the output derived from them."""
    return lines.groupBy("file_name", expr(_WORD).alias("word")).agg(
        bit_or(expr(_BIT)).alias("bits")
    )


def filter_unprocessed_lines(
    lines: DataFrame, store: Store, ledger_table: str
) -> DataFrame:
    """Return the lines not yet recorded in ``ledger_table``. A file may arrive in any number of parts."""
    ledger = store.appended(ledger_table, _LEDGER_SCHEMA)
    if not ledger.inputFiles():
        return lines
    matching_entries = filter_by_keys(ledger, lines, ["file_name"])
    bitmaps = matching_entries.groupBy("file_name", "word").agg(
        bit_or("bits").alias("bits")
    )
    joined = lines.withColumn("word", expr(_WORD)).join(
        broadcast_if_small(bitmaps), ["file_name", "word"], "left"
    )
    return joined.filter(zeroifnull("bits").bitwiseAND(expr(_BIT)) == 0).select(
        *lines.columns
    )
