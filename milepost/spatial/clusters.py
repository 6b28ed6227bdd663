"""K-means clustering of accidents by start location."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.ml.fitting import fit_deterministic
from milepost.schema import LOCATION_COLUMNS
from milepost.workspace import Snapshot

_SEED = 42
_CELL = ("cell_y", "cell_x")
_TOLERANCE_DEGREES = 0.05

Point = tuple[float, float]


def cluster_locations(silver: DataFrame, k: int = 20) -> DataFrame:
    """Assign each accident to the nearest of `k` centroids, using fewer only if there are fewer distinct points."""
    accidents = Snapshot(silver.select("id", *LOCATION_COLUMNS))
    centroids = (
        [(0.0, 0.0)]
        if accidents.is_empty
        else _refine_centres(accidents.rows, _fit_centres(accidents.rows, k), k)
    )
    return _assign_clusters(accidents.rows, centroids).drop("squared_distance")


def _fit_centres(accidents: DataFrame, k: int) -> list[Point]:
    """Fit k-means on weighted grid cell centroids, so the cost per iteration does not grow with the row count."""
    cell = [
        F.floor(F.col(coord) / _TOLERANCE_DEGREES).alias(name)
        for coord, name in zip(LOCATION_COLUMNS, _CELL)
    ]
    means = [F.avg(coord).alias(coord) for coord in LOCATION_COLUMNS]
    with Snapshot(
        accidents.groupBy(*cell).agg(*means, F.count("*").alias("weight"))
    ) as cells:
        # The default solver fails if there are fewer points than centroids.
        kmeans = KMeans(
            k=k,
            seed=_SEED,
            weightCol="weight",
            maxIter=50,
            tol=_TOLERANCE_DEGREES / 2,
            solver="row",
        )
        model = fit_deterministic(
            kmeans, LOCATION_COLUMNS, cells.rows, cells.measures["rows"], keys=_CELL
        ).stages[-1]
    return sorted((float(lat), float(lng)) for lat, lng in model.clusterCenters())


def _refine_centres(
    accidents: DataFrame, centroids: list[Point], k: int
) -> list[Point]:
    """Run Lloyd's algorithm until the centroids converge and no cluster is empty, which MLlib does not guarantee."""
    while True:
        assigned = _assign_clusters(accidents, centroids)
        clusters = (
            assigned.groupBy("cluster_no").agg(*map(F.avg, LOCATION_COLUMNS)).collect()
        )
        means = {centroids[cluster_no]: (lat, lng) for cluster_no, lat, lng in clusters}
        farthest = (
            assigned.orderBy(F.desc("squared_distance"), *LOCATION_COLUMNS).first()
            if len(means) < k
            else None
        )
        if farthest and farthest["squared_distance"] > 0:
            centroids = sorted([*means, (farthest["start_lat"], farthest["start_lng"])])
        elif any(
            math.dist(centroid, mean) > _TOLERANCE_DEGREES
            for centroid, mean in means.items()
        ):
            centroids = sorted(means.values())
        else:
            return sorted(means)


def _assign_clusters(accidents: DataFrame, centroids: list[Point]) -> DataFrame:
    lats, lngs = (F.lit(list(coords)) for coords in zip(*centroids))
    distances = [
        F.expr(f"pow(start_lat - {lat!r}D, 2) + pow(start_lng - {lng!r}D, 2)")
        for lat, lng in centroids
    ]
    return (
        accidents.withColumn("distances", F.array(*distances))
        .withColumn("squared_distance", F.array_min("distances"))
        .withColumn(
            "cluster_no",
            (F.array_position("distances", F.col("squared_distance")) - 1).cast("int"),
        )
        .withColumns(
            {
                "centre_lat": F.get(lats, "cluster_no"),
                "centre_lng": F.get(lngs, "cluster_no"),
            }
        )
        .drop("distances")
    )
