"""Impute the daily minimum temperature from the daily maximum.

The model predicts the daily range (maximum minus minimum), which varies by location and season and is wider on
unseasonably warm days. A station's mean range for a calendar month is shrunk towards its latitude band's mean, which
is in turn shrunk towards the global mean, so stations with little or no data fall back on the pooled estimates.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyalmanac.plans.joins import broadcast_if_small

# Daily ranges outside these bounds (degrees Celsius) are data errors and are excluded from the fit.
PLAUSIBLE_RANGE = (0, 40)
HELD_OUT_DAYS = (10, 20, 30)
_LATITUDE_BAND_DEGREES = 15
# Weight of the prior mean, as a pseudo-count of days.
_PRIOR_DAYS = 10


def _with_latitude_band(df: DataFrame, stations: DataFrame) -> DataFrame:
    """Add the latitude band as ``_belt``. Stations with a missing or invalid latitude share band -1."""
    bands = stations.filter(F.col("lat").between(-90, 90)).select(
        "station_id",
        F.floor((F.col("lat") + 90) / _LATITUDE_BAND_DEGREES).alias("_belt"),
    )
    return df.join(bands, "station_id", "left").fillna(-1, "_belt")


def _shrink_to_prior(prior: Column, sum_col: str, count_col: str) -> Column:
    return (F.zeroifnull(sum_col) + _PRIOR_DAYS * prior) / (
        F.zeroifnull(count_col) + _PRIOR_DAYS
    )


@dataclass(frozen=True)
class RangeModel:
    """A fitted daily range model. Its tables grow with the station count, so they are not collected to the driver."""

    stations: DataFrame
    station_months: DataFrame
    belt_months: DataFrame
    overall_range_c: float
    range_per_degree: float
    baseline_range_c: float

    def predict(self, daily_df: DataFrame) -> DataFrame:
        """Add ``predicted_tmin_c`` to rows with ``station_id``, ``obs_date`` and ``tmax_c``."""
        joined_df = (
            _with_latitude_band(
                daily_df.withColumn("_month", F.month("obs_date")), self.stations
            ).join(self.station_months, ["station_id", "_month"], "left")
            # Small enough to broadcast: at most 14 bands times 12 months.
            .join(F.broadcast(self.belt_months), ["_belt", "_month"], "left")
        )
        band_range = _shrink_to_prior(
            F.lit(self.overall_range_c), "_belt_range_sum", "_belt_days"
        )
        tmax_anomaly = F.zeroifnull(F.col("tmax_c") - F.col("_usual_tmax_c"))
        predicted_range = (
            _shrink_to_prior(band_range, "_range_sum", "_days")
            + self.range_per_degree * tmax_anomaly
        )
        return joined_df.select(
            *daily_df.columns,
            (F.col("tmax_c") - predicted_range).alias("predicted_tmin_c")
        )

    def errors(self, predictions: DataFrame) -> DataFrame:
        """Compute the MAE of the model and of a mean-training-range baseline on rows with a known minimum."""
        tmin = F.col("tmin_c")
        return predictions.agg(
            F.count(tmin).alias("day_count"),
            F.avg(F.abs(F.col("predicted_tmin_c") - tmin)).alias("model_error_c"),
            F.avg(F.abs(F.col("tmax_c") - self.baseline_range_c - tmin)).alias(
                "baseline_error_c"
            ),
        )


def is_training_day() -> Column:
    """Flag days with a known minimum as training data, except for three days per month held out for testing."""
    return F.col("tmin_c").isNotNull() & ~F.dayofmonth("obs_date").isin(*HELD_OUT_DAYS)


def fit_range_model(daily_df: DataFrame, stations: DataFrame) -> RangeModel:
    """Fit the model in one pass over days that have ``tmax_c`` and ``tmin_c``."""
    raw_range = F.col("tmax_c") - F.col("tmin_c")
    valid_range = F.when(raw_range.between(*PLAUSIBLE_RANGE), raw_range)
    station_month_stats = broadcast_if_small(
        daily_df.groupBy("station_id", F.month("obs_date").alias("_month")).agg(
            F.count(valid_range).alias("_days"),
            F.sum(valid_range).alias("_range_sum"),
            F.regr_avgx(valid_range, "tmax_c").alias("_usual_tmax_c"),
            F.regr_sxy(valid_range, "tmax_c").alias("_sxy"),
            F.regr_sxx(valid_range, "tmax_c").alias("_sxx"),
            F.count(raw_range).alias("_all_days"),
            F.sum(raw_range).alias("_all_range_sum"),
        )
    )
    # The slope is estimated within station-month groups and shrunk towards 0 with the same prior weight as the means.
    overall_range, slope, baseline_range = station_month_stats.select(
        F.zeroifnull(F.try_divide(F.sum("_range_sum"), F.sum("_days"))),
        F.zeroifnull(F.sum("_sxy") / (F.sum("_sxx") + _PRIOR_DAYS)),
        F.zeroifnull(F.try_divide(F.sum("_all_range_sum"), F.sum("_all_days"))),
    ).first()
    band_month_stats = (
        _with_latitude_band(station_month_stats, stations)
        .groupBy("_belt", "_month")
        .agg(
            F.sum("_days").alias("_belt_days"),
            F.sum("_range_sum").alias("_belt_range_sum"),
        )
    )
    return RangeModel(
        stations,
        station_month_stats,
        band_month_stats,
        overall_range,
        slope,
        baseline_range,
    )
