"""Predict frost-day probability with logistic regression on elevation, coordinates and season."""

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyalmanac.operators.frost import daily_max_temperature, flag_frost_days
from skyalmanac.plans.lineage import checkpoint

# Physically valid feature ranges. Values outside them are data entry errors, clipped so they cannot distort scaling.
SITE_RANGES = {
    "elevation": (-500.0, 9000.0),
    "lat": (-90.0, 90.0),
    "lon": (-180.0, 180.0),
}
HELD_OUT_EVERY = 5
_DAYS_PER_BIN = 7
_DIGITS = 5


def _feature_columns(day_of_year: Column) -> list[Column]:
    """Return the clipped elevation and coordinates, plus a cyclical encoding of the day of year."""
    site_cols = [
        F.least(F.greatest(F.col(name), F.lit(low)), F.lit(high))
        for name, (low, high) in SITE_RANGES.items()
    ]
    angle = day_of_year * (2 * math.pi / 365.25)
    return [*site_cols, F.cos(angle), F.sin(angle)]


@dataclass(frozen=True)
class FrostRiskModel:
    """A fitted frost model. Predicts ``frost_share`` if ``weights`` is empty, e.g. after training on a single class."""

    frost_share: float
    intercept: float = 0.0
    weights: tuple[float, ...] = ()

    def predict(self, daily_df: DataFrame) -> DataFrame:
        """Add ``frost_probability`` to rows with ``elevation``, ``lat``, ``lon`` and ``obs_date``."""
        if not self.weights:
            return daily_df.withColumn("frost_probability", F.lit(self.frost_share))
        terms = (
            weight * feature
            for weight, feature in zip(
                self.weights, _feature_columns(F.dayofyear("obs_date"))
            )
        )
        return daily_df.withColumn(
            "frost_probability", 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))
        )

    def errors(self, predictions: DataFrame) -> DataFrame:
        """Compute the mean squared error of the model and of a baseline that predicts the training frost rate."""
        return predictions.agg(
            F.count("*").alias("example_count"),
            F.avg((F.col("frost_probability") - F.col("is_frost")) ** 2).alias(
                "model_error"
            ),
            F.avg((self.frost_share - F.col("is_frost")) ** 2).alias("constant_error"),
        )


def build_frost_examples(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the ``is_frost`` label and features for each station and date with a temperature and full site data."""
    daily_df = flag_frost_days(daily_max_temperature(readings)).filter(
        F.col("max_temp_c").isNotNull()
    )
    sites = stations.select("station_id", *SITE_RANGES).dropna()
    return daily_df.join(sites, "station_id").select(
        "station_id", "obs_date", "is_frost", *SITE_RANGES
    )


def is_held_out() -> Column:
    """Flag every fifth year as test data. Splitting by year avoids leakage between correlated consecutive days."""
    return F.year("obs_date") % HELD_OUT_EVERY == 0


def fit_frost_risk(examples: DataFrame) -> FrostRiskModel:
    """Fit the model. Examples are pre-aggregated by site, week of year and label, so the cost per iteration
    does not depend on the number of years."""
    week = (
        F.floor(F.dayofyear("obs_date") / _DAYS_PER_BIN) * _DAYS_PER_BIN
        + _DAYS_PER_BIN // 2
    ).alias("day")
    counts = checkpoint(examples.groupBy(*SITE_RANGES, week, "is_frost").count())
    frost_rate = counts.select(
        F.sum(F.col("is_frost") * F.col("count")) / F.sum("count")
    ).first()[0]
    if frost_rate is None or frost_rate in (0, 1):
        return FrostRiskModel(0.5 if frost_rate is None else frost_rate)
    train_df = counts.withColumn(
        "features", array_to_vector(F.array(*_feature_columns(F.col("day"))))
    )
    model = LogisticRegression(
        labelCol="is_frost", weightCol="count", family="binomial", regParam=1e-4
    ).fit(train_df)
    # Task completion order affects the least significant digits, so round to make reruns reproducible.
    intercept, *weights = (
        float(f"{value:.{_DIGITS}g}")
        for value in (model.intercept, *model.coefficients)
    )
    return FrostRiskModel(frost_rate, intercept, tuple(weights))
