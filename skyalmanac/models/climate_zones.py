"""Climate zones from k-means clustering of station temperature profiles."""

from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyalmanac.operators.climate import TENTHS_PER_UNIT, daily_extremes
from skyalmanac.plans.lineage import checkpoint

PROFILE_COLUMNS = ["avg_tmax_c", "avg_tmin_c", "sd_tmax_c"]
_ATTEMPTS = 20


class ClimateZones(NamedTuple):
    stations: DataFrame
    """Each station's profile and ``zone_no``. Zones are numbered from 0, the coldest."""
    centres: DataFrame
    """Each zone's mean profile and ``station_count``."""


def temperature_profiles(obs: DataFrame, min_days: int = 30) -> DataFrame:
    """Compute each station's mean TMAX, mean TMIN and TMAX standard deviation over dates that have both values.

    The statistics use integer sums, so stations with identical records get identical profiles.
    """
    daily_df = daily_extremes(obs).dropna()
    count = F.count("*")
    tmax = F.col("tmax").cast("long")
    mean_tmax = F.sum(tmax) / count
    variance = F.sum((tmax * tmax).cast("double")) / count - mean_tmax * mean_tmax
    profiles = daily_df.groupBy("station_id").agg(
        count.alias("_days"),
        (mean_tmax / TENTHS_PER_UNIT).alias("avg_tmax_c"),
        (F.sum("tmin") / count / TENTHS_PER_UNIT).alias("avg_tmin_c"),
        (F.sqrt(F.greatest(variance, F.lit(0.0))) / TENTHS_PER_UNIT).alias("sd_tmax_c"),
    )
    return profiles.filter(F.col("_days") >= min_days).drop("_days")


def _fit_centroids(profiles: DataFrame, num_zones: int, seed: int) -> list[list[float]]:
    """Return centroids of ``num_zones`` non-empty clusters, or the distinct profiles if there are at most that many."""
    weighted_profiles = profiles.groupBy(PROFILE_COLUMNS).count()
    sample_profiles = (
        weighted_profiles.select(PROFILE_COLUMNS).limit(num_zones + 1).collect()
    )
    if len(sample_profiles) <= num_zones:
        return [list(profile) for profile in sample_profiles]
    train_df = checkpoint(
        VectorAssembler(inputCols=PROFILE_COLUMNS, outputCol="features").transform(
            weighted_profiles
        )
    )
    # K-means occasionally produces an empty cluster; retry with a different seed.
    for attempt in range(_ATTEMPTS):
        model = KMeans(
            k=num_zones, weightCol="count", seed=seed + attempt, maxIter=300, tol=1e-3
        ).fit(train_df)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_zones:
            return [centroid.tolist() for centroid in model.clusterCenters()]
    raise RuntimeError(
        f"k-means did not fill {num_zones} zones in {_ATTEMPTS} attempts"
    )


def climate_zones(obs: DataFrame, num_zones: int = 5, seed: int = 0) -> ClimateZones:
    """Cluster stations by mean TMAX, mean TMIN and TMAX standard deviation, all unscaled and in degrees Celsius."""
    if num_zones < 2:
        raise ValueError("there must be at least two zones")
    profiles = checkpoint(temperature_profiles(obs))
    distances = F.array(
        *[
            sum(
                (F.col(name) - value) ** 2
                for name, value in zip(PROFILE_COLUMNS, centroid)
            )
            for centroid in sorted(_fit_centroids(profiles, num_zones, seed))
        ]
    ).cast("array<double>")
    stations = profiles.withColumn(
        "zone_no", (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
    )
    means = [F.avg(name).alias(name) for name in PROFILE_COLUMNS]
    return ClimateZones(
        stations,
        stations.groupBy("zone_no").agg(*means, F.count("*").alias("station_count")),
    )
