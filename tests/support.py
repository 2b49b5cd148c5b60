"""Helpers for building small test tables and comparing results."""

import math
import random
import uuid
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from touchline.runtime import create_local_df
from touchline.schema import RATINGS, TABLES, VERDICTS
from touchline.sources.store import Store

RATING_HEADER = ";".join(RATINGS.names)
VERDICT_HEADER = ";".join(VERDICTS.names)
FIRST_DELIVERY_TIME = datetime(2024, 3, 1, 23, 30, tzinfo=UTC)


def add_parquet_file(folder, table_name: str, rows) -> None:
    """Append the rows to a table as one Parquet file."""
    schema = TABLES[table_name]
    table_dir = Path(folder) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, to_arrow_schema(schema)),
        table_dir / f"{uuid.uuid4().hex}.parquet",
    )


def write_tables(folder, **tables) -> str:
    """Write every input table, empty unless rows are given."""
    for name in TABLES:
        add_parquet_file(folder, name, tables.get(name, []))
    return str(folder)


def make_delivery_rows(file_name: str, lines, day_offset: int = 0) -> list[tuple]:
    """Build the rows of a raw-line table for one delivered file."""
    arrival_time = FIRST_DELIVERY_TIME + timedelta(days=day_offset)
    return [
        (file_name, line_number, arrival_time, line)
        for line_number, line in enumerate(lines, start=1)
    ]


def as_line(row) -> str:
    return ";".join(
        "" if value is None else str(value).replace("nan", "NaN") for value in row
    )


def assessments(
    report_ids: range, seed: int, players: int = 40
) -> tuple[list[tuple], list[tuple]]:
    """Generate ratings for five attributes, with about 5% missing, and verdicts correlated with them."""
    rng = random.Random(seed)
    ratings, verdicts = [], []
    for report in report_ids:
        player = rng.randrange(players)
        key = (report, report // 3, 900 + report % 4, player)
        position = 1 + player % 4
        talent = rng.randrange(2, 8)
        for attribute in (9, 81, 82, 100, 114):
            if rng.random() > 0.05:
                rating = 1.0 + 11 * (talent + rng.randint(-2, 2))
                ratings.append((*key, position, 2**33 + report, attribute, rating))
        verdicts.append(
            (*key, "highlighted" if talent + rng.randint(-1, 1) > 5 else "average")
        )
    return ratings, verdicts


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build small tables covering the data's edge cases. All invalid records and notes are synthetic."""
    ratings, verdicts = assessments(range(90), seed=1)
    ratings += ratings[:7]
    ratings += [(*row[:6], 1040, 0.5) for row in ratings[:40:4]]
    ratings += [(*row[:6], 7, None) for row in ratings[:3]]
    ratings += [
        (*ratings[20][:7], value)
        for value in (math.nan, math.inf, -math.inf, None, -1.0, 0.0, -0.0, 150.0)
    ]
    for null_index in range(7):
        row = tuple(
            None if i == null_index else value
            for i, value in enumerate((500, 50, 901, 3, 4, 77, 81, 45.0))
        )
        ratings.append(row)
        verdicts.append((*row[:4], "average"))
    # Add identical players to produce ties in distances and scores.
    for player in range(60, 74):
        ratings += [
            (600, 60, 902, player, 11, player, attribute, 56.0)
            for attribute in (81, 82)
        ]
        verdicts.append(
            (600, 60, 902, player, "highlighted" if player % 3 == 0 else "average")
        )
    ratings += [
        (700, 70, 903, 80, 0, 80, 201, 34.0),
        (701, 70, 950, 81, 2, 81, 300, 67.0),
    ]
    verdicts += [(700, 70, 903, 80, "average"), (800, 80, 960, 5, "highlighted")]
    labels = [
        "average",
        "highlighted",
        "below_average",
        None,
        "",
        "Average",
        "average ",
        "avérage",
    ]
    labels += ["\U0001f600", "\uffee"]
    verdicts += [
        (*verdicts[i][:4], label)
        for i, label in enumerate([*labels, "a long note " * 2_000])
    ]
    verdicts[30:33] = [(*verdicts[30][:4], "below_average"), (*verdicts[31][:4], None)]

    new_ratings, new_verdicts = assessments(range(1_000, 1_060), seed=2, players=50)
    new_ratings += [
        *ratings[10:20],
        (None, None, None, 3, 4, None, 81, 12.0),
        (1, 1, 1, 3, 4, 1, 1040, 2.5),
    ]
    new_verdicts += [
        (701, 70, 950, 81, "highlighted"),
        (*verdicts[0][:4], None),
        (None, None, None, 3, "average"),
    ]
    malformed_ratings = [
        "",
        "\r",
        RATING_HEADER,
        "1;2;3",
        "1;2;3;4;5;6;7;8,5",
        '1;2;3;4;5;6;7;"8',
    ]
    malformed_ratings.append(f"{2**63};2;3;4;5;6;7;8")
    edge_case_ratings = ['"1";" 2 ";+3;4;"5";NA;81;1e1', '1;2;3;4;5;"";"NaN";.5\r']
    edge_case_verdicts = [
        "x;2;3;4;average",
        "1;2;3;4;average;",
        '1;2;3;4;"a;""b"""',
        f'1;2;3;5;"{"note; " * 4_000}"',
    ]
    return {
        "ratings": ratings,
        "verdicts": verdicts,
        "rating_lines": [
            *make_delivery_rows(
                "b.csv",
                [RATING_HEADER, *map(as_line, new_ratings[::2]), *malformed_ratings],
            ),
            *make_delivery_rows(
                "B.csv",
                [
                    "\ufeff" + RATING_HEADER,
                    *edge_case_ratings,
                    *map(as_line, new_ratings[1::2]),
                ],
                1,
            ),
            *make_delivery_rows("only-header.csv", [RATING_HEADER + "\r"], 1),
            *make_delivery_rows("no-header.csv", ["", "5;5;5;5;5;5;82;23"], 2)[1:],
        ],
        "verdict_lines": [
            *make_delivery_rows(
                "z.csv",
                [VERDICT_HEADER, *map(as_line, new_verdicts), *edge_case_verdicts],
            ),
            *make_delivery_rows(
                "a.csv",
                [
                    VERDICT_HEADER,
                    "1;2;3;4;average\r",
                    as_line((*new_verdicts[0][:4], "undecided")),
                ],
                3,
            ),
        ],
        "position_codes": [(code, f"position {code}") for code in range(1, 11)],
        "attribute_codes": [
            *((code, f"skill {code}", False) for code in (81, 82, 100)),
            (201, "reflexes", True),
        ],
    }


@contextmanager
def session_settings(spark, settings: dict):
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def fail_before_commit(store_name: str = ""):
    """Simulate a job failure after a store writes its data files but before it writes the commit marker."""
    original_publish = Store._publish

    def failing_publish(store, folder):
        if store.root.endswith(store_name):
            raise InterruptedError("stopped by the test")
        original_publish(store, folder)

    return mock.patch.object(Store, "_publish", failing_publish)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir) / f"{name}.parquet"
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return pa.table(connection.sql(statement))


def to_tuples(table) -> list[tuple]:
    if isinstance(table, DataFrame):
        return [tuple(row) for row in table.collect()]
    if isinstance(table, pa.Table):
        return list(zip(*(column.to_pylist() for column in table.columns), strict=True))
    return [tuple(row) for row in table]


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return 2, tuple(map(_sort_key, value))
    if isinstance(value, float):
        return (1,) if math.isnan(value) else (2, round(value, 6))
    return (0,) if value is None else (2, value)


def _is_close(actual, expected) -> bool:
    if isinstance(actual, (list, tuple)):
        return (
            expected is not None
            and len(actual) == len(expected)
            and all(map(_is_close, actual, expected))
        )
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, abs_tol=1e-9) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected


def assert_same_rows(actual, expected) -> None:
    """Assert that both tables have the same rows, ignoring order and floating-point rounding error."""
    actual, expected = (
        sorted(to_tuples(table), key=_sort_key) for table in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"


def make_examples_df(
    spark, features: np.ndarray, target: np.ndarray, num_folds: int = 3
) -> DataFrame:
    rows = [
        (i, features[i].tolist(), int(target[i]), i % num_folds)
        for i in range(len(features))
    ]
    return create_local_df(
        spark, rows, "id bigint, features array<double>, target int, fold int"
    )


def scores_by_id(scored_df: DataFrame) -> np.ndarray:
    return scored_df.toPandas().sort_values("id")["score"].to_numpy()


def pairwise_auc(target, score) -> float:
    target = np.asarray(target)
    score = np.asarray(score)
    return float(
        (np.sign(score[target == 1, None] - score[target == 0]).mean() + 1) / 2
    )


def feature_matrix(pdf: pd.DataFrame) -> np.ndarray:
    return np.stack(pdf["features"])


def solve_logistic(features: np.ndarray, target) -> np.ndarray:
    """Fit L2-regularised logistic regression with Newton's method and return the intercept and weights."""
    design = np.column_stack([np.ones(len(features)), features])
    penalty = np.diag([0.0] + [1.0] * features.shape[1])
    weights = np.zeros(design.shape[1])
    for _ in range(40):
        p = 1 / (1 + np.exp(-design @ weights))
        gradient = design.T @ (p - np.asarray(target)) + penalty @ weights
        weights -= np.linalg.solve(
            design.T * (p * (1 - p)) @ design + penalty, gradient
        )
    return weights


def logistic_scores(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-weights[0] - features @ weights[1:]))


def grow_reference_tree(
    features: np.ndarray, target: np.ndarray, path: str = "T", min_leaf_size: int = 1
):
    """Yield (path, row count, positives, feature, threshold) for each node of an unpruned Gini tree, in preorder."""
    num_rows = len(target)
    positives = int(target.sum())
    candidates = []
    for feature, values in enumerate(features.T if 0 < positives < num_rows else ()):
        distinct = np.unique(values)
        for lower, upper in zip(distinct[:-1], distinct[1:], strict=True):
            children = target[values <= lower], target[values > lower]
            if min(map(len, children)) >= min_leaf_size:
                impurity = (
                    sum(2 * child.sum() * (1 - child.mean()) for child in children)
                    / num_rows
                )
                candidates.append(
                    (impurity, feature, float(lower / 2 + upper / 2), values <= lower)
                )
    if not candidates:
        yield path, num_rows, positives, None, None
        return
    min_impurity = min(split[0] for split in candidates)
    _, feature, threshold, left_mask = next(
        split for split in candidates if split[0] <= min_impurity + 1e-12
    )
    yield path, num_rows, positives, feature, threshold
    yield from grow_reference_tree(
        features[left_mask], target[left_mask], path + "L", min_leaf_size
    )
    yield from grow_reference_tree(
        features[~left_mask], target[~left_mask], path + "R", min_leaf_size
    )
