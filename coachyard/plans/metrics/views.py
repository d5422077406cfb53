"""Spark SQL views over the station's tables and metrics."""

from pyspark.sql import DataFrame, SparkSession

from coachyard.plans.metrics.trips import low_load_trips, trip_yield
from coachyard.sources.station import Station

MONTHLY_LOW_LOAD_SHARE_SQL = """
    SELECT year(y.trip_date_time) AS year,
           month(y.trip_date_time) AS month,
           count(*) AS trip_count,
           cast(sum(revenue) AS decimal(20,2)) AS revenue,
           count(l.trip_id) AS low_load_count,
           cast(sum(if(l.trip_id IS NULL, 0, revenue)) AS decimal(20,2)) AS low_load_revenue
    FROM trip_yield y LEFT JOIN low_load_trips l ON l.trip_id = y.trip_id
    GROUP BY ALL"""


def register_views(station: Station) -> None:
    """Register every source table, ``low_load_trips`` and ``trip_yield`` as temporary views."""
    for name in station.files:
        station[name].createOrReplaceTempView(name)
    for view_fn in (low_load_trips, trip_yield):
        view_fn(station.spark, station.folder).createOrReplaceTempView(view_fn.__name__)


def query_metric_views(
    spark: SparkSession, source: str, *, sql: str = MONTHLY_LOW_LOAD_SHARE_SQL
) -> DataFrame:
    """Run a SQL query on the tables and metric views; defaults to monthly low-load revenue."""
    register_views(Station.open(spark, source))
    return spark.sql(sql)
