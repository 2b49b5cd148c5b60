"""Classifiers backed by Spark ML: logistic regression, a kernel SVM, and an adapter for custom estimators."""

import logging
from dataclasses import dataclass
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Transformer
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    exp,
    explode_outer,
    lit,
    struct,
    var_pop,
    xxhash64,
    zip_with,
)

from touchline.functions.arrays import squared_distances, to_matrix, to_vectors
from touchline.models.base import Model, MultiSetClassifier, TrainingSets
from touchline.runtime import DEFAULT_SEED, run_in_parallel

log = logging.getLogger(__name__)

# Every Spark ML fit caches its own copy of the training rows.
_MAX_CONCURRENT_FITS = 3


def _fit(
    estimator: Estimator,
    sets: TrainingSets,
    fold: int,
    features: Column | str = "features",
) -> Transformer:
    train_df = sets.without(fold).select("features", "target").coalesce(sets.tasks())
    return estimator.fit(
        train_df.select(
            array_to_vector(features).alias("features"), col("target").alias("label")
        )
    )


@dataclass(frozen=True)
class LogisticModel(Model):
    """Scores rows with the probability of class 1, using a native Spark expression that also supports streaming."""

    intercept: float
    weights: list[float]

    def with_score(self, df: DataFrame) -> DataFrame:
        terms = zip_with(
            "features", lit(self.weights), lambda feature, weight: feature * weight
        )
        margin = aggregate(terms, lit(self.intercept), lambda acc, term: acc + term)
        return df.withColumn("score", 1 / (1 + exp(-margin)))


@dataclass(frozen=True)
class Logistic(MultiSetClassifier):
    """L2-regularised logistic regression.

    Minimises ``c`` times the total log loss plus half the squared norm of the weights. The intercept is not penalised.
    """

    c: float = 1.0
    max_iterations: int = 1_000
    tolerance: float = 1e-9

    def learn(self, sets: TrainingSets) -> list[Model]:
        def fit_fold(fold: int) -> LogisticModel:
            # Spark ML adds the penalty to the mean loss, and by default penalises the weights of standardised features.
            estimator = LogisticRegression(
                regParam=1 / (self.c * sets.size(fold)),
                standardization=False,
                maxIter=self.max_iterations,
                tol=self.tolerance,
            )
            model = _fit(estimator, sets, fold)
            return LogisticModel(model.intercept, model.coefficients.toArray().tolist())

        return run_in_parallel(
            sets.rows.sparkSession, fit_fold, sets.held_out, _MAX_CONCURRENT_FITS
        )


def _gaussian_kernel(
    points: np.ndarray, landmarks: np.ndarray, gamma: float
) -> np.ndarray:
    return np.exp(-gamma * squared_distances(points, landmarks))


@dataclass(frozen=True)
class KernelSvmModel(Model):
    """Scores rows with the signed margin: a weighted sum of the row's kernel similarity to each landmark."""

    gamma: float
    landmarks: np.ndarray
    weights: np.ndarray
    intercept: float
    threshold: float = 0.0

    def with_score(self, df: DataFrame) -> DataFrame:
        @arrow_udf("double")
        def compute_margin(features: pa.Array) -> pa.Array:
            similarity = _gaussian_kernel(
                to_matrix(features), self.landmarks, self.gamma
            )
            return pa.array(similarity @ self.weights + self.intercept)

        return df.withColumn("score", compute_margin("features"))


@dataclass(frozen=True)
class KernelSvm(MultiSetClassifier):
    """A soft-margin SVM with a Gaussian (RBF) kernel, where gamma is 1 / (feature count * variance of all values).

    The kernel is approximated using a fixed number of landmark rows (Williams and Seeger, "Using the Nystroem
    Method to Speed Up Kernel Machines", 2001). The resulting linear SVM is fitted on all rows until its objective
    changes by less than ``tolerance``. A warning is logged if ``max_iterations`` is reached first.
    """

    c: float = 1.0
    landmarks: int = 256
    tolerance: float = 1e-4
    max_iterations: int = 10_000
    seed: int = DEFAULT_SEED
    score_range: ClassVar[tuple[float, float]] = (-1.0, 1.0)

    def learn(self, sets: TrainingSets) -> list[Model]:
        return run_in_parallel(
            sets.rows.sparkSession,
            lambda fold: self._solve(sets, fold),
            sets.held_out,
            _MAX_CONCURRENT_FITS,
        )

    def _solve(self, sets: TrainingSets, fold: int) -> KernelSvmModel:
        train_df = sets.without(fold)
        variance = (
            train_df.select(explode_outer("features").alias("cell"))
            .agg(var_pop("cell"))
            .first()[0]
        )
        gamma = 1 / (sets.width * variance) if variance else 1.0
        sample = (
            train_df.orderBy(xxhash64("row_hash", lit(self.seed)))
            .select("features")
            .take(self.landmarks)
        )
        landmarks = np.array([row.features for row in sample])

        eigvals, eigvecs = np.linalg.eigh(_gaussian_kernel(landmarks, landmarks, gamma))
        above_cutoff = eigvals > 1e-10 * eigvals.max()
        inverse_sqrt = (
            eigvecs[:, above_cutoff] / np.sqrt(eigvals[above_cutoff])
        ) @ eigvecs[:, above_cutoff].T

        @arrow_udf("array<double>")
        def embed(features: pa.Array) -> pa.Array:
            return to_vectors(
                _gaussian_kernel(to_matrix(features), landmarks, gamma) @ inverse_sqrt
            )

        estimator = LinearSVC(
            regParam=1 / (self.c * sets.size(fold)),
            standardization=False,
            maxIter=self.max_iterations,
            tol=self.tolerance,
        )
        model = _fit(estimator, sets, fold, embed("features"))
        if model.summary().totalIterations >= self.max_iterations:
            log.warning(
                "The SVM missed its tolerance of %g in %d iterations.",
                self.tolerance,
                self.max_iterations,
            )
        return KernelSvmModel(
            gamma,
            landmarks,
            inverse_sqrt @ model.coefficients.toArray(),
            model.intercept,
        )


@dataclass(frozen=True)
class SparkModel(Model):
    """Scores rows with the Spark ML model's probability of class 1 if available, otherwise with its margin."""

    fitted: Transformer

    @property
    def threshold(self) -> float:
        return 0.5 if self.fitted.hasParam("probabilityCol") else 0.0

    def with_score(self, df: DataFrame) -> DataFrame:
        output_col = (
            "probability" if self.fitted.hasParam("probabilityCol") else "rawPrediction"
        )
        vectors_df = df.select(
            struct("*").alias("row"), array_to_vector("features").alias("features")
        )
        return self.fitted.transform(vectors_df).select(
            "row.*", vector_to_array(output_col)[1].alias("score")
        )


@dataclass(frozen=True)
class SparkEstimator(MultiSetClassifier):
    """Adapts any Spark ML classifier with default column names for use in a model comparison."""

    estimator: Estimator

    def learn(self, sets: TrainingSets) -> list[Model]:
        def fit_fold(fold: int) -> SparkModel:
            return SparkModel(_fit(self.estimator.copy(), sets, fold))

        return run_in_parallel(
            sets.rows.sparkSession, fit_fold, sets.held_out, _MAX_CONCURRENT_FITS
        )
