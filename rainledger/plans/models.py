"""Queries for the precipitation models, all of which are trained on the stored station batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rainledger.jobs import learning
from rainledger.jobs.weather import publish_station_totals
from rainledger.operators import model_selection, regression
from rainledger.operators.features import (
    FEATURES,
    LABEL,
    assemble_feature_vector,
    split_train_test,
    select_training_rows,
)
from rainledger.operators.rollups import STATION_KEY
from rainledger.plans.totals import merged_station_years
from rainledger.scratch import materialize
from rainledger.sources.exports import Exports
from rainledger.tables import STATION_BATCHES


def precip_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return numeric features and labels for recent station-years with enough readings."""
    return select_training_rows(merged_station_years(spark, data_dir))


def precip_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 70/30 train/test split, with the training set in ten folds."""
    split_df = split_train_test(precip_training_rows(spark, data_dir))
    return split_df.select(*STATION_KEY, "side", "fold")


def precip_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the train/test rows with a ``features`` vector for use with Spark ML estimators."""
    features_df = assemble_feature_vector(
        split_train_test(precip_training_rows(spark, data_dir))
    )
    return features_df.select(*STATION_KEY, "features", LABEL, "side", "fold")


def precip_regression_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each feature set and penalty on all training rows and return coefficients and errors."""
    return model_selection.build_coefficient_table(
        precip_training_rows(spark, data_dir)
    )


def precip_penalty_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten-fold cross-validation scores used to select each feature set's penalty."""
    return model_selection.cross_validate_penalties(
        split_train_test(precip_training_rows(spark, data_dir))
    )


def precip_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training job and return each feature set's tuned penalty and holdout error."""
    store = Exports(spark, data_dir).new_store(STATION_BATCHES)
    publish_station_totals(store)
    return learning.compare_models(store)


def precip_holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all rows with the tuned four-feature model, keeping their train/test assignment."""
    split_df = materialize(split_train_test(precip_training_rows(spark, data_dir)))
    predictions_df = regression.predict(
        model_selection.tune_regression(split_df), split_df
    )
    return predictions_df.select(*STATION_KEY, LABEL, "side", "prediction")


def precip_model_error_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bias and error by country for each feature set's global model."""
    training_df = materialize(
        precip_training_rows(spark, data_dir).select("country", *FEATURES, LABEL)
    )
    moments = regression.measure(training_df)
    models = [moments.fit(features) for features in model_selection.FEATURE_SETS]
    return regression.compute_errors_by_country(models, training_df)


def precip_country_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one model per country to compare the effects of location, elevation and time."""
    return regression.fit_country_models(precip_training_rows(spark, data_dir))


def precip_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each year, comparing a model trained on prior years with their mean as a baseline."""
    return model_selection.backtest(precip_training_rows(spark, data_dir))


def precip_station_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next year's mean precipitation per listed location with a saved, reloaded model."""
    exports = Exports(spark, data_dir)
    store = exports.new_store(STATION_BATCHES)
    publish_station_totals(store)
    model_path = f"{store.root}/model.json"
    learning.train_model(store, model_path)
    forecast_year = learning.get_first_forecast_year(store)
    return learning.forecast_stations(exports.stations(), model_path, forecast_year)
