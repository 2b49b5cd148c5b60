import math
import random
from collections import Counter

import pytest

from tests.support import assert_same_rows
from touchline.operators.sampling import (
    exact_split,
    grouped_folds,
    holdout_rows,
    stable_split,
    stratified_folds,
)
from touchline.plans import splits
from touchline.runtime import create_local_df


def collect_folds(spark, labels, folds=10):
    df = create_local_df(
        spark, enumerate(labels), "id bigint, label string"
    ).repartition(5)
    return [
        row.fold
        for row in stratified_folds(df, ["id"], "label", folds).orderBy("id").collect()
    ]


def test_stratified_folds_are_assigned_in_order_starting_with_first_seen_label(spark):
    assert collect_folds(spark, "zaazzzaz", folds=3) == [0, 0, 1, 0, 1, 1, 2, 2]
    assert collect_folds(spark, "za") == [0, 1]


def test_fold_sizes_differ_by_at_most_one(spark):
    labels = ["yes" if i % 5 == 4 or i > 268 else "no" for i in range(271)]
    folds = collect_folds(spark, labels)
    for label_subset in ({"no"}, {"yes"}, {"no", "yes"}):
        fold_sizes = Counter(
            fold
            for fold, label in zip(folds, labels, strict=True)
            if label in label_subset
        )
        assert sorted(fold_sizes) == list(range(10))
        assert max(fold_sizes.values()) - min(fold_sizes.values()) <= 1


@pytest.mark.parametrize(
    ("rows", "share", "tested"),
    [(0, 0.2, 0), (1, 0.2, 1), (271, 0.2, 55), (100, 0.07, 7)],
)
def test_exact_split_rounds_test_size_up(spark, rows, share, tested):
    assert holdout_rows(exact_split(spark.range(rows), ["id"], share)).count() == tested


def test_exact_split_depends_on_seed_but_not_partitioning(spark):
    df = spark.range(200)
    assert_same_rows(
        exact_split(df.repartition(7), ["id"]), exact_split(df.coalesce(1), ["id"])
    )
    assert set(exact_split(df, ["id"], seed=1).collect()) != set(
        exact_split(df, ["id"], seed=2).collect()
    )


def test_stable_split_preserves_assignments_when_rows_are_added(spark):
    initial_rows, extended_rows = (
        set(stable_split(spark.range(size), ["id"]).collect()) for size in (100, 300)
    )
    assert initial_rows < extended_rows


@pytest.mark.parametrize(
    "query", [splits.train_test_split, splits.approx_train_test_split]
)
def test_split_is_unbiased_across_profile_groups(spark, medium_dir, query):
    profiles_pdf = query(spark, medium_dir).toPandas()
    profiles_pdf["late"] = profiles_pdf.player_id > profiles_pdf.player_id.median()
    for column in ("potential_label", "position_id", "late"):
        for _, group in profiles_pdf.groupby(column):
            assert (
                abs((group.split == "test").sum() - len(group) / 5)
                <= 2 * math.sqrt(len(group)) + 1
            )


def test_invalid_split_parameters_are_rejected(spark):
    with pytest.raises(ValueError, match="test share"):
        stable_split(spark.range(3), ["id"], test_share=20)
    with pytest.raises(ValueError, match="folds"):
        collect_folds(spark, "ab", folds=1)


@pytest.mark.parametrize("groups", [0, 7, 10, 437])
def test_grouped_folds_are_balanced_and_keep_groups_intact(spark, groups):
    rng = random.Random(groups)
    rows = [
        (group, int(rng.random() < group % 4 / 4))
        for group in range(groups)
        for _ in range(rng.randint(1, 6))
    ]
    assignments = grouped_folds(
        create_local_df(spark, rows, "player bigint, target int").repartition(3),
        "player",
    ).collect()
    assert Counter(row[:2] for row in assignments) == Counter(rows)
    assert len({(row.player, row.fold) for row in assignments}) == groups
    assert len({row.fold for row in assignments}) == min(groups, 10)
    for target in (0, 1):
        fold_sizes = Counter(row.fold for row in assignments if row.target == target)
        assert all(
            abs(fold_sizes[fold] - fold_sizes.total() / 10) <= 2 * 6
            for fold in range(10)
        )


def test_each_player_is_assigned_to_one_fold(spark, odd_dir):
    profiles_pdf = splits.player_grouped_folds(spark, odd_dir).toPandas()
    assert list(profiles_pdf.columns) == [
        "player_id",
        "position_id",
        "potential_label",
        "fold",
    ]
    assert (
        profiles_pdf.player_id.duplicated().any()
        and profiles_pdf.groupby("player_id").fold.nunique().max() == 1
    )
