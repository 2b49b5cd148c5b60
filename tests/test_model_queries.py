"""Tests for queries with no SQL equivalent, validated against an exact solution or by holdout accuracy."""

import re

import numpy as np
import pandas as pd
import pytest

from tests.support import (
    feature_matrix,
    logistic_scores,
    run_sql,
    solve_logistic,
)
from touchline.plans import (
    preparation,
    streams,
)
from touchline.schema import PLAYER_KEY, PROFILE_KEY

PROFILE = list(PROFILE_KEY)
PLAYER = list(PLAYER_KEY)


def table(data_dir, statement) -> pd.DataFrame:
    return run_sql(data_dir, statement).to_pandas()


def reference_weights(data_dir) -> np.ndarray:
    examples_pdf = table(data_dir, preparation.FEATURE_VECTORS_SQL)
    return solve_logistic(feature_matrix(examples_pdf), examples_pdf.target)


def standardise_features(wide_pdf: pd.DataFrame, train_pdf: pd.DataFrame) -> np.ndarray:
    z_scores = (
        wide_pdf.reindex(columns=train_pdf.columns) - train_pdf.mean()
    ) / train_pdf.std(ddof=0).replace(0, 1)
    return np.column_stack(
        [wide_pdf.index.get_level_values("position_id"), z_scores.fillna(0)]
    )


def wide_means(data_dir) -> pd.DataFrame:
    return table(data_dir, preparation.ATTRIBUTE_MEANS_SQL).pivot_table(
        "mean_value", PROFILE, "attribute_id"
    )


def test_streaming_scores_match_reference_model(spark, odd_dir):
    players_pdf = table(odd_dir, preparation.NEW_PLAYER_FEATURES_SQL)
    scored_pdf = (
        streams.stream_score_players(spark, odd_dir)
        .toPandas()
        .merge(players_pdf, "outer", PLAYER)
    )
    np.testing.assert_allclose(
        scored_pdf.score,
        logistic_scores(reference_weights(odd_dir), feature_matrix(scored_pdf)),
        atol=1e-3,
    )
    assert (scored_pdf.value_count >= scored_pdf.rated).all()
