"""Shared training-set handling and base classes for classifiers and fitted models."""

import math
from abc import ABC, abstractmethod
from dataclasses import dataclass, replace
from functools import reduce
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, forall, lit, xxhash64

from touchline.functions.values import is_finite

# Below this row count, task startup overhead exceeds the time spent processing the rows.
_MIN_TASK_ROWS = 40_000
_MAX_TASK_ROWS = 2_000_000
_NO_FOLD = -1


@dataclass(frozen=True)
class TrainingSets:
    """Overlapping training sets backed by one DataFrame, each excluding one ``held_out`` fold.

    Iterative learners process all sets in each pass, so ten-fold cross-validation takes the same number of
    Spark jobs as a single fit. The examples are read more than once, so they should come from a stored table
    or a checkpoint.
    """

    rows: DataFrame
    width: int
    fold_sizes: dict[int, int]
    fold_positives: dict[int, int]
    held_out: tuple[int, ...]

    @classmethod
    def per_fold(cls, examples_df: DataFrame) -> "TrainingSets":
        """Validate the examples and build one training set per distinct ``fold``."""
        num_features = F.size("features")
        is_valid = col("target").isin(0, 1) & forall("features", is_finite)
        fold_stats = (
            examples_df.groupBy("fold")
            .agg(
                F.count("*").alias("size"),
                F.sum("target").alias("positives"),
                F.min(num_features).alias("narrowest"),
                F.max(num_features).alias("widest"),
                count_if(is_valid).alias("usable"),
            )
            .collect()
        )
        feature_counts = {
            count for row in fold_stats for count in (row.narrowest, row.widest)
        }
        if len(feature_counts) > 1 or any(row.usable < row.size for row in fold_stats):
            raise ValueError(
                "Every example needs a target of 0 or 1 and finite features of one common length."
            )

        fold_sizes = {row.fold: row.size for row in fold_stats}
        # Hash features in single precision, since the low-order bits of a double vary with summation order.
        key_cols = [
            name for name in examples_df.columns if name not in ("features", "fold")
        ]
        row_hash = xxhash64(*key_cols, col("features").cast("array<float>"))
        train_df = examples_df.select(
            col("features").cast("array<double>"),
            col("target").cast("int"),
            "fold",
            row_hash.alias("row_hash"),
        )
        return cls(
            rows=train_df,
            width=max(feature_counts, default=0),
            fold_sizes=fold_sizes,
            fold_positives={row.fold: int(row.positives) for row in fold_stats},
            held_out=tuple(sorted(fold_sizes)),
        )

    @classmethod
    def whole(cls, examples_df: DataFrame) -> "TrainingSets":
        """Build a single training set containing all examples."""
        return replace(
            cls.per_fold(examples_df.withColumn("fold", lit(0))), held_out=(_NO_FOLD,)
        )

    def size(self, held_out: int) -> int:
        """Return the number of rows outside the ``held_out`` fold."""
        return sum(self.fold_sizes.values()) - self.fold_sizes.get(held_out, 0)

    def positives(self, held_out: int) -> int:
        """Return the number of rows with target 1 outside the ``held_out`` fold."""
        return sum(self.fold_positives.values()) - self.fold_positives.get(held_out, 0)

    def tasks(self, visits_per_row: int = 1) -> int:
        """Return the task count for a pass that processes each row ``visits_per_row`` times."""
        total_visits = sum(self.fold_sizes.values()) * visits_per_row
        parallelism = self.rows.sparkSession.sparkContext.defaultParallelism
        return max(
            2,
            min(parallelism, total_visits // _MIN_TASK_ROWS),
            math.ceil(total_visits / _MAX_TASK_ROWS),
        )

    def learnable(self) -> "TrainingSets":
        """Return only the training sets that contain both classes."""
        return replace(
            self,
            held_out=tuple(
                f for f in self.held_out if 0 < self.positives(f) < self.size(f)
            ),
        )

    def without(self, held_out: int) -> DataFrame:
        """Return the rows outside the ``held_out`` fold."""
        return self.rows.filter(col("fold") != held_out)


class Model(ABC):
    """A fitted classifier."""

    threshold: float = 0.5

    @abstractmethod
    def with_score(self, df: DataFrame) -> DataFrame:
        """Add a ``score`` column computed from ``features``; higher means more likely positive."""

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``score`` and ``prediction`` columns, predicting 1 where the score exceeds the model's threshold."""
        return with_prediction(self.with_score(df), self.threshold)


def with_prediction(scored_df: DataFrame, threshold: float) -> DataFrame:
    """Add a ``prediction`` column: 1 if ``score`` exceeds the threshold, null if it is null, and 0 otherwise."""
    return scored_df.withColumn("prediction", (col("score") > threshold).cast("int"))


@dataclass(frozen=True)
class ConstantModel(Model):
    """Constant-score fallback for single-class training sets. The score is null if the training set was empty."""

    score: float | None
    threshold: float = 0.5

    def with_score(self, df: DataFrame) -> DataFrame:
        return df.withColumn("score", lit(self.score).cast("double"))


class Classifier(ABC):
    """A classification algorithm and its hyperparameters."""

    @abstractmethod
    def fit(self, examples_df: DataFrame) -> Model:
        """Fit a model on all examples."""

    @abstractmethod
    def score_held_out(self, examples_df: DataFrame, sets: TrainingSets) -> DataFrame:
        """Add out-of-fold ``score`` and ``prediction`` columns, using a model not trained on the row's ``fold``."""


class MultiSetClassifier(Classifier):
    """Base class for classifiers that fit several training sets at once. Handles single-class sets for subclasses."""

    # Scores representing full confidence in class 0 and class 1, respectively.
    score_range: ClassVar[tuple[float, float]] = (0.0, 1.0)

    @abstractmethod
    def learn(self, sets: TrainingSets) -> list[Model]:
        """Train one model per set, in ``sets.held_out`` order. Every set contains both classes."""

    def fit_sets(self, sets: TrainingSets) -> dict[int, Model]:
        """Fit one model per training set, keyed by held-out fold."""
        trainable_sets = sets.learnable()
        return self.with_constants(
            sets, self.learn(trainable_sets) if trainable_sets.held_out else []
        )

    def with_constants(
        self, sets: TrainingSets, fitted_models: list[Model]
    ) -> dict[int, Model]:
        """Key the fitted models by held-out fold, filling in constant models for single-class and empty sets."""
        models = dict(zip(sets.learnable().held_out, fitted_models, strict=True))
        for fold in set(sets.held_out) - set(models):
            score = (
                self.score_range[sets.positives(fold) > 0] if sets.size(fold) else None
            )
            models[fold] = ConstantModel(score, threshold=sum(self.score_range) / 2)
        return models

    def fit(self, examples_df: DataFrame) -> Model:
        return self.fit_sets(TrainingSets.whole(examples_df))[_NO_FOLD]

    def score_held_out(self, examples_df: DataFrame, sets: TrainingSets) -> DataFrame:
        return score_folds(examples_df, self.fit_sets(sets))


def score_folds(examples_df: DataFrame, models: dict[int, Model]) -> DataFrame:
    """Score each ``fold`` of the examples with its own model."""
    models = models or {_NO_FOLD: ConstantModel(None)}
    scored_dfs = (
        model.transform(examples_df.filter(col("fold") == fold))
        for fold, model in models.items()
    )
    return reduce(DataFrame.unionByName, scored_dfs)
