"""Refund prediction for ticket sales."""

from pyspark.sql import DataFrame, SparkSession

from coachyard.defaults import TRAINING_END
from coachyard.functions.statuses import ENDED, trip_has_status
from coachyard.functions.times import DatetimeLike
from coachyard.operators.joins import read_with_merge_hint
from coachyard.operators.models import LOGISTIC, Feature, ModelSpec
from coachyard.operators.sales import get_sold_lines
from coachyard.plans.learning.demand import WEEKDAY, split_by_departure
from coachyard.schema.tables import ROUTE
from coachyard.sources.releases import JobOutput
from coachyard.sources.scratch import materialize
from coachyard.sources.station import Station

LEAD_TIME_DAYS = "greatest(datediff(trip_date_time, booking_date_time), 0)"
REFUND_MODEL = ModelSpec(
    "refund",
    LOGISTIC,
    (
        Feature("lead_time", f"round(ln(1 + {LEAD_TIME_DAYS}), 1)"),
        Feature("weeks_ahead", f"least({LEAD_TIME_DAYS}, 56) / 7"),
        Feature("fare_level", "round(log2(greatest(price, 1)))"),
        WEEKDAY,
    ),
    groups={"member": ["member_id"], "route": ROUTE},
    shrinkage=20,
)


def predict_refunds(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    training_end: DatetimeLike = TRAINING_END,
) -> DataFrame:
    """Predict the refund probability of sold tickets from features known at the time of sale."""
    station = Station.open(spark, source)
    examples = materialize(
        get_sold_lines(station)
        .join(station["trips"].filter(trip_has_status(ENDED)), "trip_id")
        .join(read_with_merge_hint(station, "bookings"), "booking_id")
        .selectExpr(
            "booking_id",
            "ticket_id",
            "member_id",
            "booking_date_time",
            "price",
            "trip_date_time",
            *ROUTE,
            "refund_id IS NOT NULL AS refunded",
        )
    )
    training, holdout = split_by_departure(examples, training_end)
    labelled = training.selectExpr("*", "int(refunded) AS label", "1 AS weight")
    job_output = JobOutput(
        station, output, "predict_refunds", training_end=training_end
    )
    artifacts = job_output.publish(lambda release: REFUND_MODEL.fit(release, labelled))
    scored = score_refunds(artifacts, holdout)
    return scored.select("booking_id", "ticket_id", "refunded", "probability")


def score_refunds(artifacts: Station, sales: DataFrame) -> DataFrame:
    """Add the refund ``probability`` to new sales, using the output of ``predict_refunds``."""
    return REFUND_MODEL.predict(artifacts, sales).withColumnRenamed(
        "prediction", "probability"
    )
