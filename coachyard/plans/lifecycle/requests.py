"""Jobs that apply a batch of requests and publish the updated station tables.

Each job reads ``requests``, by default the source's ``trip_requests`` feed, and returns its
verdicts. Its output contains ``request_verdicts``, every modified table and the appended
``trips_audit``, and can be the source of the next job. Requests that already have a verdict in the
source are skipped, so processing is idempotent.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from coachyard.defaults import RUN_TIME
from coachyard.functions.statuses import MINIMUM_PASSENGERS
from coachyard.functions.times import DatetimeLike
from coachyard.operators.effects import write_effects, write_history
from coachyard.operators.rules import ALL_KINDS, CANCEL, STATUS, TICKETS
from coachyard.operators.sales import net_revenue_by_trip
from coachyard.operators.verdicts import (
    STATUS_VERDICT_COLUMNS,
    TICKET_VERDICT_COLUMNS,
    VERDICT_COLUMNS,
    validate_feed,
)
from coachyard.sources.releases import JobOutput, Release
from coachyard.sources.scratch import materialize
from coachyard.sources.station import Station

VERDICTS_TABLE = "request_verdicts"


def cancel_trips(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    requests: str | None = None,
    run_time: DatetimeLike = RUN_TIME,
) -> DataFrame:
    """Cancel trips and refund their passengers in full, to the original payment method."""
    verdicts = _run_request_job(
        spark, source, output, "cancel_trips", [CANCEL], requests, run_time
    )
    return verdicts.select(*VERDICT_COLUMNS, "refund_count", "refund_total")


def issue_tickets(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    requests: str | None = None,
    run_time: DatetimeLike = RUN_TIME,
) -> DataFrame:
    """Issue tickets for planned trips within bus capacity, and increment their available seats."""
    verdicts = _run_request_job(
        spark, source, output, "issue_tickets", [TICKETS], requests, run_time
    )
    return verdicts.selectExpr(*TICKET_VERDICT_COLUMNS)


def apply_status_changes(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    requests: str | None = None,
    run_time: DatetimeLike = RUN_TIME,
    minimum: int = MINIMUM_PASSENGERS,
) -> DataFrame:
    """Apply trip status transitions, accruing distance and revenue when a trip ends."""
    job_name = "apply_status_changes"
    verdicts = _run_request_job(
        spark, source, output, job_name, [STATUS], requests, run_time, minimum
    )
    return verdicts.selectExpr(*STATUS_VERDICT_COLUMNS)


def process_trip_requests(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    requests: str | None = None,
    run_time: DatetimeLike = RUN_TIME,
    minimum: int = MINIMUM_PASSENGERS,
) -> DataFrame:
    """Apply interleaved ticket, status and cancellation requests in submission order."""
    job_name = "process_trip_requests"
    return _run_request_job(
        spark, source, output, job_name, ALL_KINDS, requests, run_time, minimum
    ).select(
        "request_id",
        "request_kind",
        "trip_id",
        "accepted",
        "reason",
        "code",
        "status_after",
        "seats_after",
        "passengers_after",
    )


def audit_trip_requests(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    run_time: DatetimeLike = RUN_TIME,
) -> DataFrame:
    """Append audit records for the feed's accepted requests, without changing any other table."""
    station = Station.open(spark, source)

    def write(release: Release) -> None:
        verdicts = validate_feed(station, station["trip_requests"], ALL_KINDS).verdicts
        write_history(
            release, station, materialize(verdicts.filter("accepted")), run_time
        )

    job_output = JobOutput(station, output, "audit_trip_requests", run_time=run_time)
    return job_output.publish(write).written("trips_audit")


def _run_request_job(
    spark: SparkSession,
    source: str,
    output: str | None,
    job_name: str,
    kinds: Collection[str],
    requests: str | None,
    run_time: DatetimeLike,
    minimum: int = MINIMUM_PASSENGERS,
) -> DataFrame:
    station = Station.open(spark, source)
    feed = station.feed("trip_requests", requests)

    def write(release: Release) -> None:
        pending_requests = feed.rows
        if VERDICTS_TABLE in station:
            pending_requests = pending_requests.join(
                station[VERDICTS_TABLE], "request_id", "left_anti"
            )
        validation = validate_feed(station, pending_requests, kinds, minimum)
        verdicts, revenue = release.concurrently(
            lambda: release.append(VERDICTS_TABLE, validation.verdicts),
            lambda: _compute_trip_revenue(station, validation.ending_tickets),
        )
        write_effects(
            release, verdicts, validation.refundable, kinds, run_time, revenue
        )

    job_output = JobOutput(
        station, output, job_name, feed=feed.version, run_time=run_time, minimum=minimum
    )
    return job_output.publish(write).written(VERDICTS_TABLE)


def _compute_trip_revenue(
    station: Station, tickets: DataFrame | None
) -> DataFrame | None:
    if tickets is None:
        return None
    return materialize(net_revenue_by_trip(station.with_tables(tickets=tickets)))
