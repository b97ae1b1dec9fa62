"""Select feature sets and regularization penalties by cross-validation."""

from __future__ import annotations

import math
import statistics
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainledger.operators.features import FEATURES
from rainledger.operators.regression import (
    LinearModel,
    Moments,
    filter_complete_rows,
    measure,
    build_moment_aggregates,
)

# Search grid: candidate feature sets and regularization strengths.
FEATURE_SETS = (
    ("lat", "lon", "ele", "yea"),
    ("lat", "lon", "ele"),
    ("lat", "lon"),
    ("lat",),
    ("lon",),
    ("lat", "lon", "yea"),
)
PENALTIES = (0.0, 0.5, 1.0)

# Minimum number of stations and prior years required to forecast a year.
MIN_HISTORY_STATIONS = 10
MIN_HISTORY_YEARS = 2

FeatureSets = Sequence[Sequence[str]]


@dataclass(frozen=True)
class SplitMoments:
    """Per-fold and test set moments: the sufficient statistics for tuning and evaluation."""

    folds: Sequence[Moments]
    test: Moments

    @classmethod
    def measure(cls, split: DataFrame, features: Sequence[str]) -> SplitMoments:
        """Compute moments in one scan of the ``split_train_test`` output, collecting one row per fold."""
        summary = (
            filter_complete_rows(split, features)
            .groupBy("fold")
            .agg(*build_moment_aggregates(features))
        )
        moments = {
            row.fold: Moments.from_row(row, features) for row in summary.collect()
        }
        test = moments.pop(None, Moments.empty(features))
        return cls([moments[fold] for fold in sorted(moments)], test)

    def train(self, without: Moments | None = None) -> Moments:
        train_folds = (fold for fold in self.folds if fold is not without)
        return sum(train_folds, Moments.empty(self.test.features))

    def cross_validate(self, features: Sequence[str], penalty: float) -> float | None:
        """Return the mean RMSE across held-out folds, or None if there are fewer than two folds."""
        if len(self.folds) < 2:
            return None
        return statistics.fmean(
            fold.rmse(self.train(without=fold).fit(features, penalty))
            for fold in self.folds
        )

    def tune(self, features: Sequence[str], penalties: Sequence[float]) -> LinearModel:
        """Refit on all training rows with the best cross-validated penalty, using the smallest on ties."""

        def cv_error(penalty: float) -> float:
            score = self.cross_validate(features, penalty)
            return math.inf if score is None else score

        return self.train().fit(features, min(sorted(penalties), key=cv_error))


def tune_regression(
    split: DataFrame,
    features: Sequence[str] = FEATURES,
    penalties: Sequence[float] = PENALTIES,
) -> LinearModel:
    """Tune a model for one feature set by cross-validation. Test rows do not affect the result."""
    return SplitMoments.measure(split, features).tune(features, penalties)


def cross_validate_penalties(
    split: DataFrame,
    feature_sets: FeatureSets = FEATURE_SETS,
    penalties: Sequence[float] = PENALTIES,
) -> DataFrame:
    """Report cross-validation RMSE per feature set and penalty, flagging each set's selected penalty."""
    moments = SplitMoments.measure(split, _distinct_features(feature_sets))
    rows = []
    for features in feature_sets:
        best_model = moments.tune(features, penalties)
        for penalty in penalties:
            score = moments.cross_validate(features, penalty)
            rows.append(
                (best_model.feature_set, penalty, score, penalty == best_model.penalty)
            )
    schema = {
        "feature_set": "string",
        "penalty": "double",
        "cv_rmse": "double",
        "chosen": "bool",
    }
    return _create_report_df(split.sparkSession, rows, schema)


def compare_feature_sets(
    split: DataFrame,
    feature_sets: FeatureSets = FEATURE_SETS,
    penalties: Sequence[float] = PENALTIES,
) -> DataFrame:
    """Tune a model per feature set and report its RMSE on the test set."""
    moments = SplitMoments.measure(split, _distinct_features(feature_sets))
    train, test = moments.train(), moments.test
    models = (moments.tune(features, penalties) for features in feature_sets)
    rows = [
        (m.feature_set, m.penalty, train.count, test.count, test.rmse(m))
        for m in models
    ]
    schema = {
        "feature_set": "string",
        "penalty": "double",
        "train_rows": "int64",
        "test_rows": "int64",
        "test_rmse": "double",
    }
    return _create_report_df(split.sparkSession, rows, schema)


def build_coefficient_table(
    df: DataFrame,
    feature_sets: FeatureSets = FEATURE_SETS,
    penalties: Sequence[float] = PENALTIES,
) -> DataFrame:
    """Fit each candidate on all rows and report its coefficients (null if unused) and training RMSE."""
    features = _distinct_features(feature_sets)
    moments = measure(df, features)
    results = []
    for model in (
        moments.fit(feature_set, p) for feature_set in feature_sets for p in penalties
    ):
        terms = [model.intercept, *map(model.coefficients.get, features)]
        results.append(
            (
                model.feature_set,
                model.penalty,
                *terms,
                moments.count,
                moments.rmse(model),
            )
        )
    schema = {
        "feature_set": "string",
        "penalty": "double",
        "intercept": "double",
        **{f"coef_{feature}": "double" for feature in features},
        "row_count": "int64",
        "rmse": "double",
    }
    return _create_report_df(df.sparkSession, results, schema)


def backtest(df: DataFrame, feature_sets: FeatureSets = FEATURE_SETS) -> DataFrame:
    """Report yearly RMSE for unregularized models fitted on prior years and a historical mean baseline.

    Only one row of moments per year is collected to the driver, regardless of the number of fits.
    """
    features = _distinct_features(feature_sets)
    df = filter_complete_rows(df, features)
    first_years = df.groupBy("station_id").agg(F.min("obs_year").alias("obs_year"))
    by_year = df.groupBy("obs_year").agg(*build_moment_aggregates(features))
    by_year = by_year.join(
        first_years.groupBy("obs_year").count(), "obs_year", "left"
    ).fillna(0, "count")
    history = Moments.empty(features)
    num_stations = 0
    results = []
    for num_prior_years, row in enumerate(by_year.sort("obs_year").collect()):
        holdout = Moments.from_row(row, features)
        if (
            num_prior_years >= MIN_HISTORY_YEARS
            and num_stations >= MIN_HISTORY_STATIONS
        ):
            baseline_rmse = holdout.rmse(LinearModel(float(history.mean[-1]), {}))
            for model in map(history.fit, feature_sets):
                counts = history.count, holdout.count
                results.append(
                    (
                        model.feature_set,
                        row.obs_year,
                        *counts,
                        holdout.rmse(model),
                        baseline_rmse,
                    )
                )
        history = history + holdout
        num_stations = num_stations + row["count"]
    schema = {
        "feature_set": "string",
        "obs_year": "int32",
        "train_rows": "int64",
        "test_rows": "int64",
        "rmse": "double",
        "baseline_rmse": "double",
    }
    return _create_report_df(df.sparkSession, results, schema)


def _distinct_features(feature_sets: FeatureSets) -> list[str]:
    return list(
        dict.fromkeys(feature for features in feature_sets for feature in features)
    )


def _create_report_df(
    spark: SparkSession, rows: Sequence[tuple], arrow_types: dict[str, str]
) -> DataFrame:
    records = [dict(zip(arrow_types, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, pa.schema(arrow_types.items()))
    )
