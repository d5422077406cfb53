"""Graph analysis of the route network."""

from pyspark.sql import DataFrame, SparkSession

from coachyard.functions.statuses import trip_is_on_timetable
from coachyard.operators.graphs import shortest_paths
from coachyard.sources.station import load_table


def terminal_connections(spark: SparkSession, source: str) -> DataFrame:
    """Compute the shortest distance and fewest legs for every reachable pair of terminals."""
    edges = (
        load_table(spark, source, "trips")
        .filter(trip_is_on_timetable())
        .filter("distance > 0 AND start_terminal != end_terminal")
        .selectExpr(
            "start_terminal AS origin", "end_terminal AS target", "distance AS length"
        )
    )
    return shortest_paths(edges).selectExpr(
        "origin AS start_terminal",
        "target AS end_terminal",
        "length AS shortest_distance",
        "fewest_legs",
    )
