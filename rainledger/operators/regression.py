"""Linear regression with an L2 penalty, fitted from moments.

The fit, and its error on any dataset, depend only on the row count, means and covariances.
Spark aggregates these in one pass, and the moments of disjoint sets can be merged, so one scan
covers every feature set, penalty and fold. The coefficients match those of Spark ML's
``GeneralizedLinearRegression`` with the Gaussian family, which needs one scan per fit.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from rainledger.operators.features import FEATURES, LABEL
from rainledger.sources.files import SharedPath

# Minimum number of stations needed to separate the effects of the three location features.
MIN_COUNTRY_STATIONS = 10
# A feature is dropped as collinear when earlier features explain all but this fraction of its variance.
_COLLINEARITY_TOLERANCE = 1e-12


@dataclass(frozen=True)
class LinearModel:
    """An intercept and one coefficient per feature, on the original feature scale.

    A model fitted on an empty dataset has no intercept and predicts null.
    """

    intercept: float | None
    coefficients: Mapping[str, float]
    penalty: float = 0.0

    @property
    def feature_set(self) -> str:
        return ",".join(self.coefficients)

    def prediction(self) -> Column:
        """Build the prediction expression, which is null if any of the model's features is null."""
        terms = (
            F.col(feature) * weight for feature, weight in self.coefficients.items()
        )
        return sum(terms, F.lit(self.intercept).cast("double"))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model, feature names included, to a new JSON file."""
        SharedPath(spark, path).create_text(json.dumps(asdict(self), indent=1))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LinearModel:
        return cls(**json.loads(SharedPath(spark, path).read_text()))


@dataclass(frozen=True, eq=False)
class Moments:
    """Count, means and population covariances of the features and the label (at the last index)."""

    features: tuple[str, ...]
    count: int
    mean: np.ndarray
    covariance: np.ndarray

    @classmethod
    def empty(cls, features: Sequence[str]) -> Moments:
        size = len(features) + 1
        return cls(tuple(features), 0, np.zeros(size), np.zeros((size, size)))

    @classmethod
    def from_row(cls, row: Row, features: Sequence[str]) -> Moments:
        """Create moments from a row aggregated with :func:`build_moment_aggregates`."""
        if not row.row_count:
            return cls.empty(features)
        indices = range(len(features) + 1)
        mean = np.array([row[f"mean_{i}"] for i in indices])
        covariance = np.array(
            [[row[_covariance_column_name(i, j)] for j in indices] for i in indices]
        )
        return cls(tuple(features), row.row_count, mean, covariance)

    def __add__(self, other: Moments) -> Moments:
        """Merge the moments of two disjoint sets of rows."""
        if not other.count:
            return self
        count = self.count + other.count
        weight = other.count / count
        delta = other.mean - self.mean
        within_cov = (1 - weight) * self.covariance + weight * other.covariance
        between_cov = weight * (1 - weight) * np.outer(delta, delta)
        return Moments(
            self.features, count, self.mean + weight * delta, within_cov + between_cov
        )

    def fit(self, features: Sequence[str], penalty: float = 0.0) -> LinearModel:
        """Minimise the mean squared error plus an L2 penalty on the standardized coefficients.

        The penalty term is ``penalty / s`` times their sum of squares, where ``s`` is the label's
        standard deviation. Constant features get zero weight; weight is split among collinear features.
        """
        if not self.count:
            return LinearModel(None, dict.fromkeys(features, 0.0), float(penalty))
        indices = [self.features.index(feature) for feature in features]
        stddev = np.sqrt(np.diag(self.covariance))
        stddev[stddev == 0] = 1.0
        scale = stddev[indices]
        correlation = self.covariance[np.ix_(indices, indices)] / np.outer(scale, scale)
        ridge = penalty / stddev[-1] * np.eye(len(indices))
        target = self.covariance[indices, -1] / scale
        weights = (
            np.linalg.lstsq(correlation + ridge, target, rcond=_COLLINEARITY_TOLERANCE)[
                0
            ]
            / scale
        )
        intercept = float(self.mean[-1] - weights @ self.mean[indices])
        return LinearModel(
            intercept, dict(zip(features, weights.tolist())), float(penalty)
        )

    def rmse(self, model: LinearModel) -> float | None:
        """Compute the model's RMSE on the summarized rows, which need not be its training data."""
        if not self.count or model.intercept is None:
            return None
        residual_weights = np.array(
            [*(model.coefficients.get(f, 0.0) for f in self.features), -1.0]
        )
        bias = model.intercept + residual_weights @ self.mean
        return math.sqrt(
            max(residual_weights @ self.covariance @ residual_weights, 0.0) + bias**2
        )


def build_moment_aggregates(features: Sequence[str]) -> list[Column]:
    """Build the aggregate expressions for a group's moments. Features and label must be non-null."""
    columns = list(enumerate([*features, LABEL]))
    pairs = combinations_with_replacement(columns, 2)
    return [
        F.expr("count(*) AS row_count"),
        *(F.expr(f"avg({column}) AS mean_{i}") for i, column in columns),
        *(
            F.expr(f"covar_pop({a}, {b}) AS {_covariance_column_name(i, j)}")
            for (i, a), (j, b) in pairs
        ),
    ]


def filter_complete_rows(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Drop rows that are missing the label or any of ``features``."""
    return df.dropna(subset=[*features, LABEL])


def measure(df: DataFrame, features: Sequence[str] = FEATURES) -> Moments:
    """Compute the moments of all complete rows in a single scan."""
    summary = filter_complete_rows(df, features).agg(*build_moment_aggregates(features))
    return Moments.from_row(summary.first(), features)


def fit_regression(
    train: DataFrame, features: Sequence[str] = FEATURES, penalty: float = 0.0
) -> LinearModel:
    """Fit ``label`` on ``features`` with an unpenalised intercept."""
    return measure(train, features).fit(features, penalty)


def predict(model: LinearModel, df: DataFrame) -> DataFrame:
    """Add ``prediction``. It is not clipped, so it may be negative."""
    return df.withColumn("prediction", model.prediction())


def rmse(predictions: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the row count, mean label, mean prediction and RMSE, overall or by ``group_cols``."""
    return predictions.groupBy(*group_cols).agg(
        F.count("*").alias("row_count"),
        F.avg(LABEL).alias("mean_label"),
        F.avg("prediction").alias("mean_prediction"),
        F.expr(f"sqrt(avg(pow(prediction - {LABEL}, 2)))").alias("rmse"),
    )


def compute_errors_by_country(
    models: Sequence[LinearModel], df: DataFrame
) -> DataFrame:
    """Evaluate each model's bias and RMSE per country in a single scan."""
    predictions = (
        F.struct(
            F.lit(model.feature_set).alias("feature_set"),
            model.prediction().alias("prediction"),
        )
        for model in models
    )
    return rmse(
        df.select("country", LABEL, F.inline(F.array(*predictions))),
        "feature_set",
        "country",
    )


def fit_country_models(
    df: DataFrame,
    features: Sequence[str] = FEATURES,
    min_stations: int = MIN_COUNTRY_STATIONS,
) -> DataFrame:
    """Fit an unpenalised model per country; estimates are null below ``min_stations`` stations.

    Each country is aggregated to one row of moments, which is solved on the executors.
    """
    moments = (
        filter_complete_rows(df, features)
        .groupBy("country")
        .agg(
            F.count_distinct("station_id").alias("stations"),
            *build_moment_aggregates(features),
        )
    )
    label_index = len(features)
    coef_cols = {
        f"coef_{feature}": _covariance_column_name(i, label_index)
        for i, feature in enumerate(features)
    }
    weighted_means_sql = " + ".join(
        f"{column} * mean_{i}" for i, column in enumerate(coef_cols.values())
    )
    model_exprs = {
        "intercept": f"mean_{label_index} - ({weighted_means_sql})",
        **coef_cols,
        "rmse": f"sqrt(greatest({_covariance_column_name(label_index, label_index)}, 0))",
    }
    return _sweep(moments, label_index).selectExpr(
        "country",
        "stations",
        "row_count",
        *(
            f"IF(stations >= {min_stations}, {sql}, NULL) AS {name}"
            for name, sql in model_exprs.items()
        ),
    )


def _sweep(moments: DataFrame, label_index: int) -> DataFrame:
    """Apply the sweep operator (Goodnight, 1979) to each row's covariance matrix, feature by feature.

    Afterwards the label's column holds the coefficients, and its diagonal entry the residual variance.
    """
    for pivot in range(label_index):
        moments = moments.withColumn(
            f"variance_{pivot}", F.col(_covariance_column_name(pivot, pivot))
        )
    for pivot in range(label_index):
        pivot_col = _covariance_column_name(pivot, pivot)
        inverse = f"IF({pivot_col} > {_COLLINEARITY_TOLERANCE} * variance_{pivot}, 1 / {pivot_col}, 0)"
        updates = {}
        for j in range(pivot + 1, label_index + 1):
            scaled = f"{_covariance_column_name(pivot, j)} * {inverse}"
            for i in range(j + 1):
                reduced = f"{_covariance_column_name(i, j)} - {_covariance_column_name(i, pivot)} * {scaled}"
                updates[_covariance_column_name(i, j)] = F.expr(
                    scaled if i == pivot else reduced
                )
        moments = moments.withColumns(updates)
    return moments


def _covariance_column_name(i: int, j: int) -> str:
    return f"covariance_{min(i, j)}_{max(i, j)}"
