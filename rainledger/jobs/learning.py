"""Jobs that train, compare and apply the precipitation models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainledger.jobs.weather import analyse_totals
from rainledger.operators.features import (
    FEATURES,
    FOLDS,
    split_train_test,
    select_training_rows,
)
from rainledger.operators.frames import union_by_name
from rainledger.operators.model_selection import (
    FEATURE_SETS,
    PENALTIES,
    FeatureSets,
    compare_feature_sets,
)
from rainledger.operators.regression import LinearModel, fit_regression, predict
from rainledger.operators.rollups import COORDINATES
from rainledger.sources.stations import with_coordinates
from rainledger.sources.store import TableStore
from rainledger.tables import STATION_TOTALS


def compare_models(
    store: TableStore,
    feature_sets: FeatureSets = FEATURE_SETS,
    penalties: Sequence[float] = PENALTIES,
    num_folds: int = FOLDS,
    seed: int = 0,
) -> DataFrame:
    """Cross-validate a model per feature set on the published station-years, then test it."""
    split_df = split_train_test(
        select_training_rows(store.read(STATION_TOTALS)), folds=num_folds, seed=seed
    )
    return compare_feature_sets(split_df, feature_sets, penalties)


def build_full_report(store: TableStore) -> DataFrame:
    """Union the three analyses of the published totals with one ``model`` row per feature set."""
    feature_set_names = F.lit([",".join(features) for features in FEATURE_SETS])
    models_df = compare_models(store).select(
        F.lit("model").alias("analysis"),
        F.array_position(feature_set_names, F.col("feature_set"))
        .cast("int")
        .alias("sort_no"),
        "feature_set",
        F.expr("train_rows + test_rows AS row_count"),
        "penalty",
        "test_rmse",
    )
    return union_by_name([analyse_totals(store).stacked(), models_df])


def train_model(
    store: TableStore,
    model_path: str,
    features: Sequence[str] = FEATURES,
    penalty: float = 0.0,
) -> LinearModel:
    """Fit a model on all published training rows and save it to a new file."""
    model = fit_regression(
        select_training_rows(store.read(STATION_TOTALS)), features, penalty
    )
    model.save(store.spark, model_path)
    return model


def get_first_forecast_year(store: TableStore) -> int | None:
    """Return the year after the latest year in the training data."""
    return (
        select_training_rows(store.read(STATION_TOTALS))
        .agg(F.max("obs_year") + 1)
        .first()[0]
    )


def forecast_stations(
    stations: DataFrame, model_path: str, year: int | None
) -> DataFrame:
    """Predict mean precipitation in ``year`` at each distinct valid location with a saved model."""
    model = LinearModel.load(stations.sparkSession, model_path)
    locations_df = (
        with_coordinates(stations.select("station_id", *COORDINATES).distinct())
        .dropna(subset=["lat", "lon", "ele"])
        .withColumns(
            {
                "forecast_year": F.lit(year).cast("int"),
                "yea": F.lit(year).cast("double"),
            }
        )
    )
    return predict(model, locations_df).drop(*FEATURES)
