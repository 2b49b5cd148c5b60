"""Train/test splits and cross-validation folds.

Assignments are deterministic given the row keys and the seed, regardless of storage layout or partitioning.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, struct, when, xxhash64

from touchline.operators.ordering import with_row_number, with_group_row_number
from touchline.runtime import (
    DEFAULT_SEED,
    collect_bounded,
    create_local_df,
    materialize,
)

TRAIN, TEST = "train", "test"
TEST_FRACTION = 0.2
NUM_FOLDS = 10
_MAX_CLASSES = 100
_MAX_FOLDS = 1_000
# Covers every (row count, positive count) combination for groups of up to 1,400 rows.
_MAX_STRATA = 1_000_000


def _lot(keys: Sequence[str], seed: int) -> Column:
    return xxhash64(lit(seed).cast("bigint"), *keys)


def _with_split(df: DataFrame, is_test: Column) -> DataFrame:
    return df.withColumn("split", when(is_test, TEST).otherwise(TRAIN))


def _as_fraction(test_share: float) -> Fraction:
    if not 0 < test_share < 1:
        raise ValueError(f"The test share must lie between 0 and 1, not {test_share}.")
    return Fraction(str(test_share))


def exact_split(
    df: DataFrame,
    keys: Sequence[str],
    test_share: float = TEST_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a ``split`` column: ``test`` for a random ``test_share`` of the rows (rounded up), otherwise ``train``.

    Keys must be unique. Only the keys are sorted, by hash, to find the cutoff. ``df`` is rescanned but not shuffled.
    """
    fraction = _as_fraction(test_share)
    sort_key = struct(_lot(keys, seed).alias("_lot"), *keys)
    ranked = with_row_number(
        df.select(sort_key.alias("draw")).select("draw.*"), ["_lot", *keys], "_place"
    )
    cutoff_rows = (
        ranked.filter(col("_place") == math.ceil(ranked.count() * fraction))
        .drop("_place")
        .collect()
    )
    if not cutoff_rows:
        return _with_split(df, lit(False))
    cutoff = (
        lit(value).cast(field.dataType).alias(field.name)
        for value, field in zip(cutoff_rows[0], ranked.schema)
    )
    return _with_split(df, sort_key <= struct(*cutoff))


def stable_split(
    df: DataFrame,
    keys: Sequence[str],
    test_share: float = TEST_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a hash-based ``split`` column without a shuffle.

    The test fraction is approximate, but each row's assignment stays the same as the data grows.
    """
    return _with_split(
        df, _lot(keys, seed) < int(_as_fraction(test_share) * 2**64) - 2**63
    )


def training_rows(df: DataFrame) -> DataFrame:
    """Return the rows in the training split."""
    return df.filter(col("split") == TRAIN)


def holdout_rows(df: DataFrame) -> DataFrame:
    """Return the rows in the test split."""
    return df.filter(col("split") == TEST)


def stratified_folds(
    df: DataFrame, keys: Sequence[str], label_col: str, num_folds: int = NUM_FOLDS
) -> DataFrame:
    """Add a zero-based ``fold`` column so that fold sizes differ by at most one, overall and per class.

    Classes are ordered by their smallest key, and per-fold class counts come from a round-robin allocation.
    Each class's rows are then assigned to folds in contiguous key ranges, starting with fold 0.
    """
    if not 2 <= num_folds <= _MAX_FOLDS:
        raise ValueError(
            f"Cross-validation needs 2 to {_MAX_FOLDS} folds, not {num_folds}."
        )
    numbered = with_row_number(df, [label_col, *keys], "_number", start=0)
    class_stats = numbered.groupBy(label_col).agg(
        F.min(struct(*keys)).alias("first_key"),
        F.min("_number").alias("start"),
        F.count("*").alias("size"),
    )
    fold_by_end, offset = {}, 0
    for row in collect_bounded(
        class_stats.orderBy("first_key"), _MAX_CLASSES, "classes to stratify on"
    ):
        end = row.start
        for fold in range(num_folds):
            num_rows = len(range((fold - offset) % num_folds, row.size, num_folds))
            if num_rows:
                end += num_rows
                fold_by_end[end] = fold
        offset += row.size
    branches = " ".join(
        f"WHEN _number < {end}L THEN {fold}"
        for end, fold in sorted(fold_by_end.items())
    )
    return numbered.withColumn(
        "fold", expr(f"CASE {branches} ELSE 0 END" if branches else "0")
    ).drop("_number")


def grouped_folds(
    df: DataFrame, group_col: str, num_folds: int = NUM_FOLDS
) -> DataFrame:
    """Add a ``fold`` column stratified by ``target``, keeping each non-null ``group_col`` value in a single fold.

    Groups with the same row and positive counts form a stratum and are assigned round-robin. The remainders of
    all strata are assigned in batches of one group per fold, largest first. Within a batch, the group with the most
    positives goes to the fold with the fewest. As a result, row and positive counts differ between any two folds
    by at most the size of the largest group.
    """
    df = materialize(df)
    stratum_cols = ["rows", "positives"]
    groups = materialize(
        df.groupBy(group_col).agg(
            F.count("*").alias("rows"), F.sum("target").alias("positives")
        )
    )
    strata = sorted(
        collect_bounded(
            groups.groupBy(*stratum_cols).count(), _MAX_STRATA, "kinds of group"
        ),
        reverse=True,
    )
    remainders = [
        (rows, positives, count - i)
        for rows, positives, count in strata
        for i in range(count % num_folds)
    ]
    assignments = []
    positives_by_fold = [0] * num_folds
    for start in range(0, len(remainders), num_folds):
        batch = sorted(
            remainders[start : start + num_folds], key=lambda entry: -entry[1]
        )
        for entry, fold in zip(
            batch,
            sorted(range(num_folds), key=positives_by_fold.__getitem__),
            strict=False,
        ):
            assignments.append((*entry, fold))
            positives_by_fold[fold] += entry[1]

    overrides = create_local_df(
        df.sparkSession,
        assignments,
        "rows bigint, positives bigint, turn bigint, fold int",
    )
    group_folds = (
        with_group_row_number(groups, stratum_cols, [group_col], "turn")
        .join(overrides, [*stratum_cols, "turn"], "left")
        .select(
            group_col,
            coalesce("fold", (col("turn") % num_folds).cast("int")).alias("fold"),
        )
    )
    return df.join(group_folds, group_col).select(*df.columns, "fold")


def get_non_empty_folds(df: DataFrame) -> list[int]:
    """Return the IDs of the non-empty folds in ascending order."""
    return sorted(
        row.fold
        for row in collect_bounded(df.select("fold").distinct(), _MAX_FOLDS, "folds")
    )
