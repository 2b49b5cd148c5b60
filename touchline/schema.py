"""Schemas, keys and codes of the scouting tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Join key for ratings and verdicts; identifies one scout's report on one player in one match.
VERDICT_KEY = ("task_response_id", "match_id", "evaluator_id", "player_id")
# Identifies a player in a position, with or without a verdict.
PLAYER_KEY = ("player_id", "position_id")
# Identifies a profile (player, position and verdict label), the grain of the wide table.
PROFILE_KEY = (*PLAYER_KEY, "potential_label")
RATING_IDS = (*VERDICT_KEY, "position_id", "analysis_id", "attribute_id")

GOALKEEPER = 1
LOWEST_POINTS, HIGHEST_POINTS = 1, 100

AVERAGE = "average"
HIGHLIGHTED = "highlighted"
BELOW_AVERAGE = "below_average"
# Labels predicted by the classifiers; a label's index is its target value.
CLASS_LABELS = (AVERAGE, HIGHLIGHTED)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


RATINGS = _build_schema(
    **dict.fromkeys(RATING_IDS, LongType()), attribute_value=DoubleType()
)
VERDICTS = _build_schema(
    **dict.fromkeys(VERDICT_KEY, LongType()), potential_label=StringType()
)
LABELLED_RATINGS = StructType([*RATINGS, VERDICTS["potential_label"]])
LINES = _build_schema(
    file_name=StringType(),
    line_no=LongType(),
    delivered_at=TimestampType(),
    line_text=StringType(),
)
POSITION_CODES = _build_schema(position_id=LongType(), position_name=StringType())
ATTRIBUTE_CODES = _build_schema(
    attribute_id=LongType(), attribute_name=StringType(), keeper_only=BooleanType()
)

TABLES = {
    "ratings": RATINGS,
    "verdicts": VERDICTS,
    "rating_lines": LINES,
    "verdict_lines": LINES,
    "position_codes": POSITION_CODES,
    "attribute_codes": ATTRIBUTE_CODES,
}
