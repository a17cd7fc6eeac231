"""Cluster user locations into coarse regions that could replace exact coordinates.

Runs k-means on degrees treated as planar coordinates, initialised from equally populated longitude bands.
No iteration increases the sum of squared distances, so the result is never worse than those bands, and it is
deterministic. MLlib's KMeans guarantees neither, as it does not accept initial centres.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from annalake.operators.windows import key_count, row_number, with_windows
from annalake.sources.events import active_users
from annalake.storage.lake import BRONZE_TABLE, Lake, create_lake_from_data_dir
from annalake.storage.scratch import stage

CENTRES_TABLE = "region_centres"

Centre = tuple[float, float]

# Convergence thresholds: relative and absolute tolerances on the reduction in the sum of squared distances.
_TOLERANCE = 0.002
_NEGLIGIBLE_GAIN_PER_USER = 1e-20


def get_active_user_locations(bronze: DataFrame) -> DataFrame:
    """Return the active users with a valid latitude and longitude."""
    users = active_users(bronze, "latitude", "longitude")
    return users.where((F.abs("latitude") <= 90) & (F.abs("longitude") <= 180))


def fit_centres(points: DataFrame, n_regions: int) -> list[Centre]:
    """Fit at most `n_regions` centres. Each iteration is one aggregation that collects a row per region."""
    sort_columns = ["longitude", "latitude"]
    ranked = with_windows(
        points.select(sort_columns),
        [],
        sort_columns,
        rank=row_number(),
        size=key_count(),
    )
    bands = ranked.groupBy(F.floor((F.col("rank") - 1) * n_regions / F.col("size")))
    centres = sorted(
        {(band[1], band[2]) for band in bands.avg("latitude", "longitude").collect()}
    )
    while centres:
        by_cluster = points.withColumn("nearest", _nearest_centre(centres)).groupBy(
            "nearest.cluster"
        )
        clusters = by_cluster.agg(
            F.avg("latitude"),
            F.avg("longitude"),
            F.count("*").alias("users"),
            F.sum("nearest.cost").alias("cost"),
        ).collect()
        means = {row.cluster: (row[1], row[2]) for row in clusters}
        gain = sum(
            row.users * _squared_distance(means[row.cluster], centres[row.cluster])
            for row in clusters
        )
        if gain <= sum(
            _TOLERANCE * row.cost + _NEGLIGIBLE_GAIN_PER_USER * row.users
            for row in clusters
        ):
            break
        centres = [means.get(cluster, centre) for cluster, centre in enumerate(centres)]
    return centres


def with_regions(points: DataFrame, centres: list[Centre]) -> DataFrame:
    """Add the cluster index and coordinates of the nearest centre."""
    clustered = points.withColumn("cluster", _nearest_centre(centres)["cluster"])
    centre = _as_array(centres)[F.col("cluster")]
    return clustered.withColumns(
        {"centre_latitude": centre["latitude"], "centre_longitude": centre["longitude"]}
    )


def locate_users(lake: Lake, n_regions: int) -> DataFrame:
    """Cluster the active users, publish the centres to the gold layer, and return each user's region."""
    points = stage(get_active_user_locations(lake.bronze.read(BRONZE_TABLE)))
    centres = fit_centres(points, n_regions)
    centres_df = lake.spark.range(1, numPartitions=1).select(
        F.posexplode(_as_array(centres)).alias("cluster", "centre")
    )
    lake.gold.publish(CENTRES_TABLE, centres_df.select("cluster", "centre.*"))
    return with_regions(points, centres)


def _squared_distance(a, b):
    """Return the squared Euclidean distance between two points, given as pairs of numbers or of columns."""
    delta_lat, delta_lon = a[0] - b[0], a[1] - b[1]
    return delta_lat * delta_lat + delta_lon * delta_lon


def _as_array(centres: list[Centre]) -> Column:
    pairs = [
        F.struct(F.lit(latitude), F.lit(longitude)) for latitude, longitude in centres
    ]
    return F.array(*pairs).cast("array<struct<latitude: double, longitude: double>>")


def _nearest_centre(centres: list[Centre]) -> Column:
    def to_candidate(centre: Column, index: Column) -> Column:
        cost = _squared_distance(
            (F.col("latitude"), F.col("longitude")),
            (centre["latitude"], centre["longitude"]),
        )
        return F.struct(cost.alias("cost"), index.alias("cluster"))

    return F.array_min(F.transform(_as_array(centres), to_candidate))


def user_location_clusters(
    spark: SparkSession, data_dir: str, n_regions: int = 8
) -> DataFrame:
    """Cluster active users' coordinates into regions and return each user with the nearest centre."""
    return locate_users(create_lake_from_data_dir(spark, data_dir), n_regions)
