"""Feature vectors for the classifiers: the unscaled position code followed by each attribute's z-score."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_remove, col, concat, explode, size

from touchline.functions.values import to_double_array
from touchline.operators.encoding import as_features
from touchline.operators.pivot import collect_to_map, means_by_code
from touchline.operators.sampling import exact_split, stratified_folds
from touchline.operators.scaling import Scaler
from touchline.profiles import (
    attribute_columns,
    attribute_means,
    player_totals,
    wide_profiles,
    with_target,
)
from touchline.runtime import DEFAULT_SEED, materialize
from touchline.schema import PLAYER_KEY, PROFILE_KEY


class Examples(NamedTuple):
    """One row per profile with its ``target`` and ``features``, plus the fitted scaler used to build them."""

    rows: DataFrame
    scaler: Scaler


def get_fitted_attribute_ids(scaler: Scaler) -> list[int]:
    """Return the attribute IDs that a profile scaler was fitted on, in feature vector order."""
    return [int(column) for column in scaler.columns]


def build_feature_vectors(
    wide_df: DataFrame, keep_cols: Sequence[str], scaler: Scaler
) -> DataFrame:
    """Select ``keep_cols`` from a wide table of means and assemble ``features`` using a fitted scaler."""
    vector = concat(array(col("position_id").cast("double")), scaler.scores())
    return wide_df.select(
        *keep_cols, as_features(vector, ["position_id", *scaler.columns])
    )


def build_labelled_examples(ratings: DataFrame, verdicts: DataFrame) -> Examples:
    """Build the profiles, fit a scaler on all of them, and return the scaled examples."""
    wide_df = wide_profiles(ratings, verdicts)
    scaler = Scaler.fit(wide_df, attribute_columns(wide_df))
    return Examples(
        build_feature_vectors(with_target(wide_df), [*PROFILE_KEY, "target"], scaler),
        scaler,
    )


def build_unscaled_examples(ratings: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Like ``build_labelled_examples``, but with unscaled means. Missing values are imputed with the column mean."""
    wide_df = wide_profiles(ratings, verdicts)
    scaler = Scaler.fit(wide_df, attribute_columns(wide_df))
    imputed_df = with_target(
        wide_df.fillna({name: mean for name, (mean, _) in scaler.scaling.items()})
    )
    feature_cols = ["position_id", *scaler.columns]
    return imputed_df.select(
        *PROFILE_KEY, "target", as_features(to_double_array(feature_cols), feature_cols)
    )


def new_player_features(ratings: DataFrame, scaler: Scaler) -> DataFrame:
    """Build features per player and position from batch or streaming ratings. No verdicts are required.

    ``value_count`` counts the ratings of fitted attributes, and ``rated`` counts the fitted attributes with a rating.
    """
    attribute_ids = get_fitted_attribute_ids(scaler)
    totals = player_totals(ratings, attribute_ids).withColumn(
        "rated", size(array_remove("counts", 0))
    )
    keep_cols = [*PLAYER_KEY, "value_count", "rated"]
    return build_feature_vectors(
        means_by_code(totals, keep_cols, attribute_ids), keep_cols, scaler
    )


def with_folds(profiles: DataFrame) -> DataFrame:
    """Add a ``fold`` column that assigns each profile to one of ten folds, stratified by label."""
    return stratified_folds(profiles, PROFILE_KEY, "potential_label")


def means_with_folds(ratings: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return each profile's ``mean_value`` per ``attribute_id`` in long format, with the profile's ``fold``."""
    profiles = materialize(
        collect_to_map(
            attribute_means(ratings, verdicts),
            PROFILE_KEY,
            "attribute_id",
            "mean_value",
        )
    )
    return with_folds(profiles).select(
        *PROFILE_KEY, "fold", explode("cells").alias("attribute_id", "mean_value")
    )


def with_split(profiles: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add a ``split`` column that randomly assigns profiles to an exact 80/20 train/test split."""
    return exact_split(materialize(profiles), PROFILE_KEY, seed=seed)
