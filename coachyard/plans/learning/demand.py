"""Predict trip demand from calendar and route features.

Each job trains on the trips that departed before ``training_end``, saves its model to ``output``
and returns predictions alongside actual values for the holdout trips.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coachyard.defaults import TRAINING_END
from coachyard.functions.statuses import (
    ENDED,
    LOW_LOAD_THRESHOLD,
    is_low_load,
    load_factor,
    trip_has_status,
)
from coachyard.functions.times import DatetimeLike, departure_month, moment
from coachyard.operators.models import LINEAR, Feature, ModelSpec
from coachyard.operators.sales import aggregate_trip_sales, with_sales
from coachyard.schema.tables import ROUTE
from coachyard.sources.releases import JobOutput, Release
from coachyard.sources.scratch import materialize
from coachyard.sources.station import Station

# Bucket the departure hour into night, daytime, evening peak and late evening.
DAY_PART = """
    CASE WHEN hour(trip_date_time) < 6 THEN 0 WHEN hour(trip_date_time) < 16 THEN 1
         WHEN hour(trip_date_time) < 20 THEN 2 ELSE 3 END"""
WEEKDAY = Feature("weekday", "weekday(trip_date_time)", 7)
CALENDAR = (
    WEEKDAY,
    Feature("month", "month(trip_date_time) - 1", 12),
    Feature("day_part", DAY_PART, 4),
)

LOAD_FACTOR_MODEL = ModelSpec(
    "load_factor", LINEAR, CALENDAR, {"route": ROUTE}, shrinkage=2
)
OCCUPANCY_MODEL = ModelSpec(
    "occupancy", LINEAR, CALENDAR, {"route": ROUTE}, shrinkage=2
)

# Scales the logistic function to approximate the standard normal CDF to within 0.01.
PROBIT_TO_LOGIT_SCALE = 1.702
MIN_STDDEV = 0.05


def predict_low_load(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    training_end: DatetimeLike = TRAINING_END,
) -> DataFrame:
    """Predict the probability that a trip runs under 40% full, so its bus can be changed in time.

    The model is a regression on the load factor, which is more informative than a binary label.
    The training RMSE is then used to convert each predicted load factor into a probability.
    """
    station = Station.open(spark, source)
    examples = materialize(
        station["trips"]
        .filter(trip_has_status(ENDED))
        .join(aggregate_trip_sales(station), "trip_id")
        .select(
            "trip_id",
            "trip_date_time",
            *ROUTE,
            is_low_load().alias("low_load"),
            _clamp_to_unit_interval(load_factor()).alias("label"),
            F.lit(1).alias("weight"),
        )
    )
    training, holdout = split_by_departure(examples, training_end)

    def train(release: Release) -> None:
        LOAD_FACTOR_MODEL.fit(release, training)
        predictions = LOAD_FACTOR_MODEL.predict(release.station, training)
        rmse_expr = (
            f"greatest(sqrt(avg(pow(label - prediction, 2))), {MIN_STDDEV}) AS spread"
        )
        release.replace("load_factor_spread", predictions.selectExpr(rmse_expr))

    artifacts = JobOutput(
        station, output, "predict_low_load", training_end=training_end
    ).publish(train)
    return score_low_load(artifacts, holdout).select(
        "trip_id", "low_load", "probability"
    )


def score_low_load(artifacts: Station, trips: DataFrame) -> DataFrame:
    """Add the low-load ``probability`` to trips, using the model saved by ``predict_low_load``."""
    rmse = artifacts["load_factor_spread"].scalar()
    z_score = (F.col("prediction") - LOW_LOAD_THRESHOLD) / rmse
    probability = 1 / (1 + F.exp(PROBIT_TO_LOGIT_SCALE * z_score))
    return LOAD_FACTOR_MODEL.predict(artifacts, trips).withColumn(
        "probability", probability
    )


def forecast_route_demand(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    training_end: DatetimeLike = TRAINING_END,
) -> DataFrame:
    """Forecast monthly passengers per route from each trip's predicted occupancy rate."""
    station = Station.open(spark, source)
    examples = materialize(
        with_sales(station["trips"].filter(trip_has_status(ENDED)), station)
        .join(station["buses"], "bus_id", "left")
        .select("trip_date_time", *ROUTE, "bus_capacity", "passenger_count")
    )
    training, holdout = split_by_departure(examples, training_end)

    def train(release: Release) -> None:
        trips_with_capacity = training.filter("bus_capacity > 0")
        occupancy = _clamp_to_unit_interval(F.expr("passenger_count / bus_capacity"))
        OCCUPANCY_MODEL.fit(
            release,
            trips_with_capacity.withColumns({"label": occupancy, "weight": F.lit(1)}),
        )
        release.replace(
            "usual_capacity",
            trips_with_capacity.selectExpr("avg(bus_capacity) AS seats"),
        )

    job_output = JobOutput(
        station, output, "forecast_route_demand", training_end=training_end
    )
    return (
        score_demand(job_output.publish(train), holdout)
        .groupBy(*ROUTE, *departure_month())
        .agg(
            F.count("*").alias("trip_count"),
            F.sum("passenger_count").alias("actual_passengers"),
            F.sum("expected_passengers").alias("forecast_passengers"),
        )
    )


def score_demand(artifacts: Station, trips: DataFrame) -> DataFrame:
    """Add ``expected_passengers`` to trips. Requires a ``bus_capacity`` column, which may be null."""
    known_capacity = F.expr("if(bus_capacity > 0, bus_capacity, NULL)")
    capacity = F.coalesce(
        known_capacity, artifacts["usual_capacity"].scalar(), F.lit(0)
    )
    expected_passengers = capacity * _clamp_to_unit_interval(F.col("prediction"))
    return OCCUPANCY_MODEL.predict(artifacts, trips).withColumn(
        "expected_passengers", expected_passengers
    )


def split_by_departure(
    examples: DataFrame, training_end: DatetimeLike
) -> tuple[DataFrame, DataFrame]:
    """Split examples into a training set (departures before ``training_end``) and a holdout set."""
    is_training = F.col("trip_date_time") < moment(training_end)
    return examples.filter(is_training), examples.filter(~is_training)


def _clamp_to_unit_interval(value: Column) -> Column:
    """Clamp a value to [0, 1] so that counter drift can't distort the fit. Null becomes 1."""
    return F.greatest(F.least(value, F.lit(1.0)), F.lit(0.0))
