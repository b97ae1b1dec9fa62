"""Tests that compare the regression models with row-level NumPy fits and Spark ML."""

import math

import numpy as np
import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import functions as F
from pytest import approx

from rainledger.operators import model_selection, regression
from rainledger.operators.features import (
    FEATURES,
    assemble_feature_vector,
    split_train_test,
)
from rainledger.operators.model_selection import FEATURE_SETS, PENALTIES
from rainledger.operators.regression import LinearModel
from rainledger.operators.rollups import STATION_KEY
from rainledger.plans import feed_sql, models, models_sql, streams, totals_sql
from rainledger.scratch import materialize
from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    run_sql,
    to_sorted_tuples,
)
from tests.odd_tables import create_dataframe

TRAINING_SCHEMA = "lat double, lon double, label double"


def fit(rows, features, penalty=0.0):
    """Fit ridge regression by augmented least squares and return (intercept, coefficients)."""
    x = rows[list(features)].to_numpy()
    y = rows["label"].to_numpy()
    penalty_matrix = np.diag(math.sqrt(len(y) * penalty / y.std()) * x.std(axis=0))
    design_matrix = np.vstack([x - x.mean(axis=0), penalty_matrix])
    weights = np.linalg.lstsq(
        design_matrix, np.r_[y - y.mean(), np.zeros(len(features))], rcond=None
    )[0]
    return y.mean() - x.mean(axis=0) @ weights, dict(zip(features, weights))


def predict(model, rows):
    intercept, weights = model
    return intercept + sum(
        weight * rows[feature] for feature, weight in weights.items()
    )


def error(model, rows):
    return math.sqrt(((predict(model, rows) - rows["label"]) ** 2).mean())


def compute_cross_validation_error(train, features, penalty):
    fold_masks = (train["fold"] == fold for fold in range(10))
    return np.mean(
        [
            error(fit(train[~mask], features, penalty), train[mask])
            for mask in fold_masks
        ]
    )


def select_best_penalty(train, features):
    return min(
        PENALTIES,
        key=lambda penalty: compute_cross_validation_error(train, features, penalty),
    )


def to_nullable_tuples(rows):
    return rows.astype(object).where(rows.notna(), None).itertuples(index=False)


@pytest.fixture(scope="module")
def rows(generated_dir):
    sql = f"""
        FROM ({models_sql.PRECIP_TRAINING_ROWS}) NATURAL JOIN ({models_sql.PRECIP_TRAIN_TEST_SPLIT})
    """
    return run_sql(sql, generated_dir).to_pandas()


@pytest.fixture(scope="module")
def train(rows):
    return rows[rows["side"] == "train"]


@pytest.fixture(scope="module")
def training(spark, generated_dir):
    return materialize(models.precip_training_rows(spark, generated_dir))


def test_candidate_coefficients_match_numpy(spark, generated_dir, rows):
    expected = []
    for features in FEATURE_SETS:
        for penalty in PENALTIES:
            model = fit(rows, features, penalty)
            fit_summary = (
                model[0],
                *map(model[1].get, FEATURES),
                len(rows),
                error(model, rows),
            )
            expected.append((",".join(features), penalty, *fit_summary))
    assert_rows_equal(models.precip_regression_fit(spark, generated_dir), expected)


def test_cross_validation_scores_match_numpy(spark, generated_dir, train):
    expected = [
        (
            ",".join(features),
            p,
            compute_cross_validation_error(train, features, p),
            p == select_best_penalty(train, features),
        )
        for features in FEATURE_SETS
        for p in PENALTIES
    ]
    assert_rows_equal(models.precip_penalty_tuning(spark, generated_dir), expected)


def test_holdout_comparison_matches_numpy(spark, generated_dir, rows, train):
    test = rows.drop(train.index)
    expected = []
    for features in FEATURE_SETS:
        penalty = select_best_penalty(train, features)
        test_rmse = error(fit(train, features, penalty), test)
        expected.append((",".join(features), penalty, len(train), len(test), test_rmse))
    assert_rows_equal(models.precip_model_comparison(spark, generated_dir), expected)
    assert expected[0][-1] < test["label"].std()


def test_tuned_model_predictions_match_numpy(spark, generated_dir, rows, train):
    model = fit(train, FEATURES, select_best_penalty(train, FEATURES))
    expected = rows[[*STATION_KEY, "label", "side"]].assign(
        prediction=predict(model, rows)
    )
    assert_rows_equal(
        models.precip_holdout_predictions(spark, generated_dir),
        to_nullable_tuples(expected),
    )


def test_errors_by_country_match_numpy(spark, generated_dir, rows):
    expected = []
    for features in FEATURE_SETS:
        model = fit(rows, features)
        for country, group in rows.groupby("country"):
            means = group["label"].mean(), predict(model, group).mean()
            expected.append(
                (",".join(features), country, len(group), *means, error(model, group))
            )
    assert_rows_equal(
        models.precip_model_error_by_country(spark, generated_dir), expected
    )


def test_per_country_models_match_numpy(spark, generated_dir, rows):
    expected = []
    for country, group in rows.groupby("country"):
        station_count = group["station_id"].nunique()
        model = fit(group, FEATURES)
        fit_summary = (model[0], *model[1].values(), error(model, group))
        expected.append(
            (
                country,
                station_count,
                len(group),
                *(fit_summary if station_count >= 10 else [None] * 6),
            )
        )
    assert {row[-1] is None for row in expected} == {True, False}
    assert_rows_equal(models.precip_country_models(spark, generated_dir), expected)


def test_forecast_covers_all_parseable_locations(spark, generated_dir, rows):
    sql = f"SELECT DISTINCT * FROM ({feed_sql.STATION_FILE_PARSE})"
    locations = (
        run_sql(sql, generated_dir)
        .to_pandas()
        .dropna()
        .assign(yea=rows["obs_year"].max() + 1)
    )
    expected = locations.assign(prediction=predict(fit(rows, FEATURES), locations))
    forecast_df = models.precip_station_forecast(spark, generated_dir)
    assert_rows_equal(
        forecast_df, to_nullable_tuples(expected.drop(columns=["lat", "lon", "ele"]))
    )


def test_stream_scoring_uses_model_trained_on_historical_data(
    spark, generated_dir, rows
):
    intercept, weights = fit(rows, FEATURES)
    feature_exprs = [
        *map(feed_sql.number, ("latitude", "longitude", "elevation")),
        "obs_year",
    ]
    terms = " + ".join(
        f"{x} * '{weight}'::DOUBLE"
        for x, weight in zip(feature_exprs, weights.values())
    )
    sql = f"""
        SELECT * EXCLUDE (total_sum), '{intercept}'::DOUBLE + {terms}
        FROM ({totals_sql.STATION_YEAR_TOTALS})
    """
    scored_df = streams.stream_model_scoring(spark, generated_dir)
    assert_rows_equal(scored_df, to_sorted_tuples(run_sql(sql, generated_dir)))


def test_tuning_matches_spark_ml(training):
    split_df = materialize(split_train_test(training, folds=2))
    estimator = GeneralizedLinearRegression(family="gaussian")
    cv_model = CrossValidator(
        estimator=estimator,
        estimatorParamMaps=ParamGridBuilder()
        .addGrid(estimator.regParam, PENALTIES)
        .build(),
        evaluator=RegressionEvaluator(),
        numFolds=2,
        foldCol="fold",
    ).fit(assemble_feature_vector(split_df.where("side = 'train'")))
    scores = model_selection.cross_validate_penalties(split_df, [FEATURES]).collect()
    assert [score.cv_rmse for score in scores] == approx(cv_model.avgMetrics, rel=1e-9)
    tuned_model = model_selection.tune_regression(split_df)
    spark_ml_model = cv_model.bestModel
    assert tuned_model.intercept == approx(spark_ml_model.intercept, rel=1e-7)
    assert list(tuned_model.coefficients.values()) == approx(
        list(spark_ml_model.coefficients), rel=1e-7
    )


def test_split_has_expected_proportions_and_groups_by_station_year(rows):
    station_years = rows.drop_duplicates(["station_id", "obs_year", "side", "fold"])
    assert not station_years.duplicated(["station_id", "obs_year"]).any()
    assert len(station_years) < len(rows)
    assert (station_years["side"] == "train").mean() == approx(0.7, abs=0.02)
    fold_fractions = station_years["fold"].value_counts(normalize=True)
    assert fold_fractions.to_dict() == approx(dict.fromkeys(range(10), 0.1), abs=0.02)


def test_split_depends_on_seed_not_partitioning_or_row_order(training):
    baseline = to_sorted_tuples(split_train_test(training))
    assert (
        to_sorted_tuples(
            split_train_test(training.repartition(5).sort(F.desc("label")))
        )
        == baseline
    )
    assert to_sorted_tuples(split_train_test(training, seed=1)) != baseline


def test_holdout_labels_do_not_leak_into_model(training):
    split_df = split_train_test(training)
    corrupted_df = split_df.withColumn(
        "label", F.expr("IF(side = 'test', -1e6, label)")
    )
    original_model, refit_model = map(
        model_selection.tune_regression, (split_df, corrupted_df)
    )
    assert refit_model.coefficients == approx(original_model.coefficients)


def test_saved_model_round_trips_and_is_not_overwritten(spark, tmp_path):
    model = LinearModel(0.1 + 0.2, {"yea": 1 / 3, "lat": -2e-9}, 0.5)
    path = str(tmp_path / "model.json")
    model.save(spark, path)
    loaded = LinearModel.load(spark, path)
    assert (loaded, loaded.feature_set) == (model, "yea,lat")
    with pytest.raises(FileExistsError):
        model.save(spark, path)


@pytest.mark.parametrize(
    "lon", [lambda lat: 5.0, lambda lat: 2.0 * lat], ids=["flat", "collinear"]
)
def test_redundant_feature_does_not_affect_exact_fit(spark, lon):
    points = [(float(lat), lon(lat), 3.0 * lat + 1) for lat in range(12)]
    points_df = create_dataframe(
        spark, TRAINING_SCHEMA, [*points, (None, 1.0, 9.0), (1.0, 1.0, math.nan)]
    )
    model = regression.fit_regression(points_df, ["lat", "lon"])
    assert (
        regression.rmse(regression.predict(model, points_df.dropna())).first().rmse
        < 1e-9
    )
    country_df = points_df.selectExpr("*", "'CA' AS country", "lat AS station_id")
    country_models_df = regression.fit_country_models(country_df, ["lat", "lon"])
    assert_rows_equal(country_models_df.drop("rmse"), [("CA", 12, 12, 1.0, 3.0, 0.0)])


def test_fit_is_numerically_stable_with_large_feature_offset(spark):
    points_df = create_dataframe(
        spark, TRAINING_SCHEMA, [(1e9 + step, 0.0, 2.0 * step) for step in range(100)]
    )
    assert regression.fit_regression(points_df, ["lat"]).coefficients == approx(
        {"lat": 2.0}, rel=1e-7
    )


def test_empty_input_returns_null_rmse_and_smallest_penalty(spark):
    empty_df = create_dataframe(spark, f"{TRAINING_SCHEMA}, fold int", [])
    comparison_df = model_selection.compare_feature_sets(
        empty_df, [["lat"]], [1.0, 0.5]
    )
    assert_rows_equal(comparison_df, [("lat", 0.5, 0, 0, None)])


def test_feature_vectors_are_compatible_with_spark_ml(spark, generated_dir):
    vectors_df = models.precip_feature_vectors(spark, generated_dir)
    _, weights = fit(
        run_sql(models_sql.PRECIP_TRAINING_ROWS, generated_dir).to_pandas(), FEATURES
    )
    assert list(GeneralizedLinearRegression().fit(vectors_df).coefficients) == approx(
        [*weights.values()]
    )
    arrays_df = vectors_df.withColumn("features", vector_to_array("features"))
    assert_matches_sql(arrays_df, models_sql.PRECIP_FEATURE_VECTORS, generated_dir)


def test_backtest_matches_per_year_numpy_fits(spark, data_dir):
    rows = run_sql(models_sql.PRECIP_TRAINING_ROWS, data_dir).to_pandas()
    expected = []
    for year, test_rows in rows.groupby("obs_year"):
        train_rows = rows[rows["obs_year"] < year]
        if (
            train_rows["station_id"].nunique() >= 10
            and train_rows["obs_year"].nunique() >= 2
        ):
            baseline_rmse = error((train_rows["label"].mean(), {}), test_rows)
            for features in FEATURE_SETS:
                errors = error(fit(train_rows, features), test_rows), baseline_rmse
                expected.append(
                    (",".join(features), year, len(train_rows), len(test_rows), *errors)
                )
    assert_rows_equal(models.precip_forecast_backtest(spark, data_dir), expected)
