"""Parse and validate raw export lines into typed rows.

Every line is skipped (a header or an empty line), accepted, or rejected for one of these reasons:

- ``bad_fields``: the line has an unclosed quote, or its field count does not match the schema;
- ``bad_number``: a numeric field is neither a valid number of its type nor a missing value.
"""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, get, inline, lit, size, struct, when
from pyspark.sql.types import DataType, StringType, StructType

from touchline.functions.delimited import (
    field_text,
    matches_types,
    matches_fast_path,
    number_text,
    split_fields,
    try_cast_text,
    strip_carriage_return,
)
from touchline.schema import LINES, RATINGS, VERDICTS

SKIPPED = "skipped"
ACCEPTED = "accepted"
BAD_FIELDS = "bad_fields"
BAD_NUMBER = "bad_number"
REJECTED = (BAD_FIELDS, BAD_NUMBER)


@dataclass(frozen=True)
class Export:
    """An export file type, defined by the name of its raw lines table and its expected schema.

    The methods are stateless transformations, so they support both batch and streaming DataFrames.
    """

    table: str
    schema: StructType

    @property
    def types(self) -> list[DataType]:
        """The field data types, in schema order."""
        return [field.dataType for field in self.schema]

    def check(self, lines: DataFrame) -> DataFrame:
        """Parse every line, adding its typed fields and validation ``status``."""
        line, types = col("_line"), self.types
        text_cols = {}
        typed_cols = {}
        error_conditions = [~matches_types(line, types)]
        for index, (name, data_type) in enumerate(
            zip(self.schema.names, types, strict=True)
        ):
            unquote = field_text if data_type == StringType() else number_text
            text_cols[f"_text_{name}"] = unquote(get("_fields", index))
            typed_cols[name] = try_cast_text(col(f"_text_{name}"), data_type)
            error_conditions.append(
                expr(f"_text_{name} IS NOT NULL AND {name} IS NULL")
            )
        status = (
            when((col("line_no") == 1) | (line == ""), SKIPPED)
            .when(~size("_fields").eqNullSafe(len(types)), BAD_FIELDS)
            .when(reduce(or_, error_conditions), BAD_NUMBER)
            .otherwise(ACCEPTED)
        )
        # The generator blocks predicate pushdown. A filter pushed below the parsing step would split the
        # line again for every field reference.
        parsed = inline(array(struct(*self.schema.names, status.alias("status"))))
        return (
            lines.withColumn("_line", strip_carriage_return(col("line_text")))
            .withColumn("_fields", split_fields(line))
            .withColumns(text_cols)
            .withColumns(typed_cols)
            .select(*LINES.names, parsed)
        )

    def accepted(self, checked_lines: DataFrame) -> DataFrame:
        """Return the accepted lines as typed rows with their source file and line number."""
        return checked_lines.filter(col("status") == ACCEPTED).select(
            "file_name", "line_no", *self.schema.names
        )

    def rejected(self, checked_lines: DataFrame) -> DataFrame:
        """Return the malformed lines with their raw text and rejection reason."""
        return checked_lines.filter(col("status").isin(*REJECTED)).select(
            lit(self.table).alias("source_table"),
            "file_name",
            "line_no",
            col("status").alias("reason"),
            "line_text",
        )

    def read(self, lines: DataFrame) -> DataFrame:
        """Validate raw lines and return the accepted ones as typed rows."""
        return self.accepted(self.check(lines))

    def read_rejects(self, lines: DataFrame) -> DataFrame:
        """Validate raw lines and return the malformed ones, parsing only those that fail the fast-path check."""
        return self.rejected(
            self.check(
                lines.filter(
                    ~matches_fast_path(
                        strip_carriage_return(lines.line_text), self.types
                    )
                )
            )
        )


RATING_EXPORT = Export("rating_lines", RATINGS)
VERDICT_EXPORT = Export("verdict_lines", VERDICTS)


def rejected_lines(rating_lines: DataFrame, verdict_lines: DataFrame) -> DataFrame:
    """Return the malformed lines from both exports."""
    return RATING_EXPORT.read_rejects(rating_lines).unionByName(
        VERDICT_EXPORT.read_rejects(verdict_lines)
    )
