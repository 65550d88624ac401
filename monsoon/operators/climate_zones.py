"""Climate zones: stations grouped by their average weather."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monsoon.operators.joins import join_known_stations

# The columns of a station's profile and the measures that they average.
PROFILE = {"mean_temperature": "temperature_2m_mean", "mean_precipitation_hours": "precipitation_hours",
           "mean_radiation": "shortwave_radiation_sum", "mean_et0": "et0_fao_evapotranspiration"}


def station_profiles(days: DataFrame, stations: DataFrame) -> DataFrame:
    """``location_id, district`` and the four means of each registered station; stations without one of them are left out."""
    means = days.groupBy("location_id").agg(*(F.avg(measure).alias(name) for name, measure in PROFILE.items()))
    return join_known_stations(means.dropna(subset=list(PROFILE)), stations).select("location_id", "district", *PROFILE)


def climate_zones(profiles: DataFrame, zones: int = 5, starts: int = 12) -> DataFrame:
    """``profiles`` with their ``zone``, 1 for the warmest: k-means over the standardised means, the best of several starts.

    Standardised means have mean 0 and sample deviation 1, or are all 0 if constant. With no more stations than zones, each
    has its own. Stations with equal profiles share a zone, so there may be fewer zones than asked for.
    """
    stats = profiles.agg(F.count("*").alias("n"), *(f(name).alias(f"{part}_{name}") for name in PROFILE
                                                    for part, f in (("mean", F.avg), ("deviation", F.stddev_samp)))).first()
    if stats["n"] <= zones:
        # No more rows than zones.
        warmest = Window.partitionBy(F.lit(0)).orderBy(F.desc("mean_temperature"), "location_id")
        return profiles.withColumn("zone", F.row_number().over(warmest))
    scaled = profiles.select("*", *(((F.col(name) - stats[f"mean_{name}"]) / (stats[f"deviation_{name}"] or 1.0)).alias(f"_{name}") for name in PROFILE))
    points = VectorAssembler(inputCols=[f"_{name}" for name in PROFILE], outputCol="_point").transform(scaled).persist()
    try:
        fits = [KMeans(k=zones, seed=seed, maxIter=50, tol=1e-6, featuresCol="_point", predictionCol="_cluster",
                       initMode="random" if seed % 2 else "k-means||").fit(points) for seed in range(starts)]
        best = reduce(lambda a, b: b if b.summary.trainingCost < a.summary.trainingCost else a, fits)
        # The clusters are stated by their centres, so the result doesn't need the points that were kept for fitting.
        clusters = best.transform(VectorAssembler(inputCols=[f"_{name}" for name in PROFILE], outputCol="_point").transform(scaled))
        ranks = clusters.groupBy("_cluster").agg(F.avg("mean_temperature").alias("_warmth"))
        warmest = Window.partitionBy(F.lit(0)).orderBy(F.desc("_warmth"), "_cluster")
        named = ranks.select("_cluster", F.row_number().over(warmest).alias("zone"))
        return clusters.join(F.broadcast(named), "_cluster").select(*profiles.columns, "zone")
    finally:
        points.unpersist()
