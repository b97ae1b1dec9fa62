"""Build the feature table used to train the precipitation models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainledger.functions.hashing import uniform_draw
from rainledger.operators.analysis import MIN_READINGS, MIN_YEAR, well_covered
from rainledger.operators.rollups import STATION_KEY
from rainledger.sources.stations import with_coordinates

# Latitude, longitude, elevation and year predict the mean precipitation.
FEATURES = ("lat", "lon", "ele", "yea")
LABEL = "label"

# Fraction of rows used for training, and the number of cross-validation folds.
TRAIN_SHARE = 0.7
FOLDS = 10


def with_numeric_features(station_years: DataFrame) -> DataFrame:
    """Add the four features as doubles (null if unparseable) and mean precipitation as ``label``."""
    return with_coordinates(station_years).withColumns(
        {"yea": F.col("obs_year").cast("double"), LABEL: F.col("avg_prcp")}
    )


def select_training_rows(
    station_years: DataFrame, min_year: int = MIN_YEAR, min_count: int = MIN_READINGS
) -> DataFrame:
    """Select keys, features and label for well-covered station-years with no missing feature or label."""
    features_df = with_numeric_features(
        station_years.filter(well_covered(min_year, min_count))
    )
    return features_df.select(*STATION_KEY, *FEATURES, LABEL).dropna(
        subset=[*FEATURES, LABEL]
    )


def split_train_test(
    df: DataFrame,
    key: Sequence[str] = ("station_id", "obs_year"),
    train_fraction: float = TRAIN_SHARE,
    folds: int = FOLDS,
    seed: int = 0,
) -> DataFrame:
    """Add ``side`` (``train`` or ``test``) and, for training rows, a 0-based ``fold``.

    Both depend only on ``key`` and ``seed``, so the split is the same across runs and feature sets,
    and a station-year listed under two locations cannot leak between the training and test sets.
    """
    if not 0 < train_fraction < 1 or folds < 2:
        raise ValueError(
            "the train share must lie between 0 and 1, with at least two folds"
        )
    is_train = uniform_draw(key, f"side-{seed}") < train_fraction
    fold = (uniform_draw(key, f"fold-{seed}") * folds).cast("int")
    return df.withColumns(
        {
            "side": F.when(is_train, "train").otherwise("test"),
            "fold": F.when(is_train, fold),
        }
    )


def assemble_feature_vector(
    df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Add the ``features`` vector that Spark ML estimators expect."""
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(df)
