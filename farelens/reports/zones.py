"""Reports on valid records by zone, route and borough.

Records are always aggregated by zone ID before the zone lookup is joined, so a high-volume zone never
skews a join, and every window runs over at most one row per route or per zone and week.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, date_add, desc, expr, floor, lit, row_number

from farelens.functions.calendar import month_start, week_start, year_month, year_week
from farelens.functions.trip import rate_category, trip_metrics, trip_seconds
from farelens.operators import graphs, quantiles
from farelens.reports.weekly import with_variation
from farelens.schema import ROUTE_KEYS
from farelens.sources.workspace import materialize

UNKNOWN_BOROUGH = "Unknown"


def _with_zone_field(
    df: DataFrame, zones: DataFrame, id_column: str, field: str, alias: str
) -> DataFrame:
    return df.join(
        zones.selectExpr(f"locationid AS {id_column}", f"{field} AS {alias}"),
        id_column,
        "left",
    )


def _with_route_zone_fields(
    routes: DataFrame, zones: DataFrame, field: str, suffix: str
) -> DataFrame:
    with_origin = _with_zone_field(
        routes, zones, "pulocationid", field, f"from_{suffix}"
    )
    return _with_zone_field(with_origin, zones, "dolocationid", field, f"to_{suffix}")


def weekly_report_by_zone(records: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute weekly trip counts, means and week-over-week change for each pickup zone.

    Each zone's missing weeks are filled in over the date range of all records, so the change always compares
    consecutive weeks.
    """
    means = {
        f"mean_trip_{name}": avg(metric) for name, metric in trip_metrics().items()
    }
    weekly_stats = materialize(
        records.dropna(subset="pulocationid")
        .groupBy("pulocationid", week_start().alias("week"))
        .agg(
            expr("count(*) AS total_services"),
            *(mean.alias(name) for name, mean in means.items()),
        )
    )
    first_week, last_week = weekly_stats.agg(F.min("week"), F.max("week")).first()
    span_days = (last_week - first_week).days if first_week else 0
    week_spine = (
        weekly_stats.select("pulocationid")
        .distinct()
        .withColumn("days", expr(f"explode(sequence(0, {span_days}, 7))"))
        .select("pulocationid", date_add(lit(first_week), col("days")).alias("week"))
    )
    filled_weeks = week_spine.join(
        weekly_stats, ["pulocationid", "week"], "left"
    ).fillna(0, "total_services")
    report = _with_zone_field(
        filled_weeks, zones, "pulocationid", "zone_name", "zone_name"
    ).select(
        "pulocationid",
        year_week("week").alias("year_week"),
        "zone_name",
        "total_services",
        *means,
    )
    return with_variation(report, per=["pulocationid"])


def borough_flows(records: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute monthly trips, miles and passengers between boroughs, and each flow's share of its origin's trips."""
    routes = records.groupBy(month_start().alias("month"), *ROUTE_KEYS).agg(
        expr("count(*) AS services"),
        expr("sum(trip_distance) AS distances"),
        expr("sum(passenger_count) AS passengers"),
    )
    flows = (
        _with_route_zone_fields(routes, zones, "borough", "borough")
        .fillna(UNKNOWN_BOROUGH, ["from_borough", "to_borough"])
        .groupBy(year_month("month").alias("year_month"), "from_borough", "to_borough")
        .agg(
            *(
                F.sum(metric).alias(metric)
                for metric in ("services", "distances", "passengers")
            )
        )
    )
    origin_total = F.sum("services").over(
        Window.partitionBy("year_month", "from_borough")
    )
    return flows.withColumn("origin_share", col("services") / origin_total)


def top_routes(records: DataFrame, zones: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the ``top_n`` routes by trip count per rate category and month, breaking ties by ascending zone IDs."""
    rank_window = Window.partitionBy("rate_category", "month").orderBy(
        desc("services"), *ROUTE_KEYS
    )
    ranked_routes = (
        records.dropna(subset=list(ROUTE_KEYS))
        .groupBy(
            rate_category().alias("rate_category"),
            month_start().alias("month"),
            *ROUTE_KEYS,
        )
        .agg(
            expr("count(*) AS services"), expr("avg(total_amount) AS mean_trip_amount")
        )
        .withColumn("route_rank", row_number().over(rank_window))
        .filter(col("route_rank") <= top_n)
    )
    return _with_route_zone_fields(ranked_routes, zones, "zone_name", "zone").select(
        "rate_category",
        year_month("month").alias("year_month"),
        "route_rank",
        *ROUTE_KEYS,
        "from_zone",
        "to_zone",
        "services",
        "mean_trip_amount",
    )


def compute_zone_rank(
    records: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute departures, arrivals and a centrality ``score`` for each zone.

    The score is the zone's PageRank in the route graph, with edges weighted by record count.
    """
    edges = materialize(
        records.dropna(subset=list(ROUTE_KEYS))
        .groupBy(*ROUTE_KEYS)
        .count()
        .toDF("source", "target", "weight")
    )
    traffic = (
        edges.selectExpr(
            "stack(2, source, weight, 0L, target, 0L, weight) AS (node, leaving, arriving)"
        )
        .groupBy("node")
        .agg(expr("sum(leaving) AS departures"), expr("sum(arriving) AS arrivals"))
    )
    scores = graphs.page_rank(edges, damping, tolerance)
    return traffic.join(scores, "node").withColumnRenamed("node", "locationid")


def compute_travel_times(records: DataFrame, min_records: int = 3) -> DataFrame:
    """Compute the shortest travel time for every pair of zones connected in the route graph.

    Each route between two distinct zones with at least ``min_records`` records is an edge, weighted by its lower
    median duration in whole seconds. ``direct_seconds`` is the weight of the pair's direct edge, if any.
    """
    durations = records.filter("pulocationid != dolocationid").withColumn(
        "value", floor(trip_seconds())
    )
    edges = materialize(
        quantiles.rank_few_values(
            quantiles.count_values(durations, ROUTE_KEYS), ROUTE_KEYS
        )
        .groupBy(*ROUTE_KEYS)
        .agg(
            quantiles.lower_median().alias("cost"),
            quantiles.group_size().alias("records"),
        )
        .filter(col("records") >= min_records)
        .selectExpr("pulocationid AS source", "dolocationid AS target", "cost")
    )
    direct_times = edges.withColumnRenamed("cost", "direct_seconds")
    return (
        graphs.shortest_paths(edges)
        .join(direct_times, ["source", "target"], "left")
        .toDF(
            "from_locationid",
            "to_locationid",
            "best_seconds",
            "leg_count",
            "direct_seconds",
        )
    )
