"""K-means clustering of trips on log duration, log distance and log amount.

MLlib's k-means does not accept initial centroids, and its random initialisation tends to waste some on outliers
from meters left running. Here the centroids are initialised along a line from small to large trips, so the
result is deterministic, and each iteration of Lloyd's algorithm is one aggregation.
"""

from math import dist, hypot
from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, element_at, expr, floor, lit, log

from farelens.functions.trip import trip_metrics
from farelens.sources.workspace import materialize, stage_as_parquet

Point = list[float]

_FEATURES = ("log_time", "log_distance", "log_amount")

# Grid cells are 5% wide in each metric.
_CELLS_PER_UNIT = 20

# Converged once no centroid moves further than this, scaled by the points' spread when the spread is below 1.
_CONVERGENCE_TOLERANCE = 0.02
_ROUNDING_ERROR = 1e-9


def cluster_trips(trips: DataFrame, kinds: int = 6) -> DataFrame:
    """Return one row per centroid, numbered by trip distance, with its trip count and sum of squared errors.

    K-means first runs on the weighted cell means of a fine grid, whose size levels off as the input grows,
    and then on the individual trips, which usually takes one iteration. Counts and errors are exact.
    """
    points = stage_as_parquet(
        trips.select(*map(log, trip_metrics().values())).toDF(*_FEATURES), "points"
    )
    cells = _cell_means(points)
    centres, tolerance = _init_centroids(cells, kinds)
    for weighted_points in (cells, points.withColumn("trips", lit(1))):
        centres = _settle(weighted_points, centres, kinds, tolerance)
    centres.sort(key=lambda centre: centre[_FEATURES.index("log_distance")])
    centre = element_at(lit(centres).cast("array<array<double>>"), col("cluster_no"))
    return (
        _assign_clusters(points, centres)
        .groupBy("cluster_no")
        .agg(expr("count(*) AS services"), expr("sum(error) AS squared_error"))
        .withColumns(
            {feature: centre[index] for index, feature in enumerate(_FEATURES)}
        )
        .select("cluster_no", *_FEATURES, "services", "squared_error")
    )


def _cell_means(points: DataFrame) -> DataFrame:
    return materialize(
        points.groupBy(
            *(floor(col(feature) * _CELLS_PER_UNIT) for feature in _FEATURES)
        )
        .agg(
            *(avg(feature).alias(feature) for feature in _FEATURES),
            expr("count(*) AS trips"),
        )
        .select(*_FEATURES, "trips")
    )


def _assign_clusters(points: DataFrame, centres: list[Point]) -> DataFrame:
    """Add the nearest centroid's cluster number (lowest on ties) and the squared distance to it."""
    errors = (
        " + ".join(
            f"pow({feature} - {x!r}D, 2)" for feature, x in zip(_FEATURES, centre)
        )
        for centre in centres
    )
    return points.selectExpr(
        "*", f"CAST(array({', '.join(errors)}) AS ARRAY<DOUBLE>) AS errors"
    ).selectExpr(
        *points.columns,
        "int(array_position(errors, array_min(errors))) AS cluster_no",
        "array_min(errors) AS error",
    )


def _feature_array_sql(template: str) -> str:
    return f"array({', '.join(template.format(axis=feature) for feature in _FEATURES)})"


def _init_centroids(cells: DataFrame, kinds: int) -> tuple[list[Point], float]:
    """Return initial centroids on a line through the cells (none for empty input) and the convergence tolerance."""
    means, stddevs = cells.selectExpr(
        _feature_array_sql("sum({axis} * trips) / sum(trips)"),
        _feature_array_sql("stddev_pop({axis})"),
    ).first()
    if None in means:
        return [], 0.0
    z_scores = (NormalDist().inv_cdf((index + 0.5) / kinds) for index in range(kinds))
    centres = [
        [mean + z_score * stddev for mean, stddev in zip(means, stddevs)]
        for z_score in z_scores
    ]
    return centres, max(
        _ROUNDING_ERROR, _CONVERGENCE_TOLERANCE * min(1, hypot(*stddevs))
    )


def _settle(
    points: DataFrame, centres: list[Point], kinds: int, tolerance: float
) -> list[Point]:
    """Run weighted Lloyd's algorithm. Return centroids of ``kinds`` non-empty clusters, or one per distinct point."""
    while centres:
        clusters = (
            _assign_clusters(points, centres)
            .groupBy("cluster_no")
            .agg(
                expr(
                    f"{_feature_array_sql('sum({axis} * trips) / sum(trips)')} AS mean"
                ),
                expr(
                    f"{_feature_array_sql('min({axis})')} != {_feature_array_sql('max({axis})')} AS divisible"
                ),
                expr("max(error) AS worst_error"),
                expr(f"{_feature_array_sql('max_by({axis}, error)')} AS worst_point"),
            )
            .collect()
        )
        new_centres = [
            cluster.mean if cluster.divisible else cluster.worst_point
            for cluster in clusters
        ]
        splittable_clusters = [cluster for cluster in clusters if cluster.divisible]
        if len(clusters) < kinds and splittable_clusters:
            # Reinitialise an empty cluster at the point furthest from its centroid in any splittable cluster.
            new_centres.append(
                max(
                    splittable_clusters, key=lambda cluster: cluster.worst_error
                ).worst_point
            )
        elif all(
            dist(cluster.mean, centres[cluster.cluster_no - 1]) <= tolerance
            for cluster in clusters
        ):
            return [centres[cluster.cluster_no - 1] for cluster in clusters]
        centres = new_centres
    return []
