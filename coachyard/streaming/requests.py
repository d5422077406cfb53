"""Streaming validation of trip requests.

Each micro-batch uses the same set-based rules as the batch jobs, starting from the status and seats
that earlier batches saved in ``trip_states``. Pending requests are validated in ``request_id``
order, regardless of file layout or trigger settings. A request that arrives after a later one for
the same trip was processed is validated against the current state and recorded in ``late_requests``.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coachyard.defaults import RUN_TIME
from coachyard.functions.times import DatetimeLike
from coachyard.operators.effects import (
    ISSUED_REFUNDS,
    ISSUED_TICKETS,
    write_refunds,
    write_tickets,
)
from coachyard.operators.rules import STATUS, TICKETS, RuleSet
from coachyard.operators.sales import aggregate_trip_sales
from coachyard.operators.verdicts import (
    STATUS_VERDICT_COLUMNS,
    get_first_cancellations,
    validate_requests,
    get_lines_to_refund,
    get_initial_trip_states,
)
from coachyard.sources.releases import JobOutput, Release
from coachyard.sources.scratch import materialize, materialized
from coachyard.sources.station import Station
from coachyard.streaming.runner import TriggerConfig, run_ordered_stream, run_stream
from coachyard.streaming.state import (
    get_latest_state,
    deduplicate_batch,
    upsert_state,
    has_state_table,
    filter_to_key_range,
)

TRIP_STATES_TABLE = "trip_states"
VERDICTS_TABLE = "live_verdicts"


def stream_status_verdicts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Validate incoming status requests, persisting each trip's status between batches."""
    station = Station.open(spark, source)
    initial_states_df = materialize(
        get_initial_trip_states(station, passengers=aggregate_trip_sales(station))
    )

    def write_batch(requests_df: DataFrame, release: Release) -> None:
        verdicts = _validate_batch(release, requests_df, initial_states_df, STATUS)
        _save_trip_states(release, verdicts)

    job_output = JobOutput(station, output, "stream_status_verdicts")
    return (
        _run_request_stream(job_output, STATUS, write_batch, pace)
        .written(VERDICTS_TABLE)
        .selectExpr(*STATUS_VERDICT_COLUMNS)
    )


def stream_ticket_issuance(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Issue tickets for incoming requests, tracking each trip's seats to prevent overbooking.

    Rejected requests are recorded in ``live_verdicts`` with their rejection reason.
    """
    station = Station.open(spark, source)
    initial_states_df = materialize(get_initial_trip_states(station))

    def write_batch(requests_df: DataFrame, release: Release) -> None:
        verdicts = _validate_batch(release, requests_df, initial_states_df, TICKETS)
        release.concurrently(
            lambda: write_tickets(release, verdicts),
            lambda: _save_trip_states(release, verdicts),
        )

    job_output = JobOutput(station, output, "stream_ticket_issuance")
    return _run_request_stream(job_output, TICKETS, write_batch, pace).written(
        ISSUED_TICKETS
    )


def stream_cancellation_refunds(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    run_time: DatetimeLike = RUN_TIME,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Refund passengers as cancellations arrive, ignoring repeat cancellations of the same trip.

    Refunds for open trips are precomputed and stored sorted by trip, so each batch scans little data.
    """
    station = Station.open(spark, source)
    refundable_df = _get_refundable_lines(station)

    def write_batch(requests_df: DataFrame, release: Release) -> None:
        cancellations_df = deduplicate_batch(
            release, get_first_cancellations(requests_df), "trip_id", "seen_trips"
        )
        refunds_df = filter_to_key_range(
            refundable_df, cancellations_df, "trip_id"
        ).join(cancellations_df, "trip_id")
        write_refunds(release, refunds_df, run_time, mark_lines=False)

    job_output = JobOutput(station, output, "stream_cancellation_refunds")
    published = run_stream(
        pace.read(station, "trip_requests"), job_output, write_batch, pace
    )
    return published.written(ISSUED_REFUNDS).drop("request_id", "refund_date_time")


@materialized
def _get_refundable_lines(station: Station) -> DataFrame:
    return materialize(
        get_lines_to_refund(station, station["trips"].select("trip_id"))
    ).orderBy("trip_id")


def _run_request_stream(
    job_output: JobOutput,
    request_kind: str,
    write_batch: Callable[[DataFrame, Release], None],
    trigger_config: TriggerConfig,
) -> Station:
    requests_df = job_output.source.stream("trip_requests").filter(
        f"request_kind = '{request_kind}'"
    )
    return run_ordered_stream(
        requests_df,
        "request_id",
        "seen_requests",
        job_output,
        write_batch,
        trigger_config,
    )


def _validate_batch(
    release: Release,
    requests_df: DataFrame,
    initial_states_df: DataFrame,
    request_kind: str,
) -> DataFrame:
    if has_state_table(release.station, TRIP_STATES_TABLE):
        states_df = materialize(
            get_latest_state(
                release.station, TRIP_STATES_TABLE, ["trip_id"], among=requests_df
            )
        )
        late_requests_df = requests_df.join(states_df, "trip_id").filter(
            "request_id < last_request_id"
        )
        release.append(
            "late_requests",
            late_requests_df.select("request_id", "trip_id", "last_request_id"),
        )
        state_overrides = {
            "first_status": F.coalesce("status_after", "first_status"),
            "first_seats": F.coalesce("seats_after", "first_seats"),
        }
        requested_trips_df = initial_states_df.join(
            requests_df.select("trip_id").distinct(), "trip_id"
        )
        restored_states_df = requested_trips_df.join(
            states_df, "trip_id", "left"
        ).withColumns(state_overrides)
        initial_states_df = materialize(
            restored_states_df.select(*initial_states_df.columns)
        )
    return release.append(
        VERDICTS_TABLE,
        validate_requests(requests_df, initial_states_df, RuleSet([request_kind])),
    )


def _save_trip_states(release: Release, verdicts: DataFrame) -> None:
    states_df = (
        verdicts.filter("status_after IS NOT NULL")
        .groupBy("trip_id")
        .agg(
            F.max_by("status_after", "request_id").alias("status_after"),
            F.max_by("seats_after", "request_id").alias("seats_after"),
            F.max("request_id").alias("last_request_id"),
        )
    )
    if has_state_table(release.station, TRIP_STATES_TABLE):
        previous_df = get_latest_state(
            release.station, TRIP_STATES_TABLE, ["trip_id"], among=verdicts
        )
        previous_df = previous_df.selectExpr(
            "trip_id", "last_request_id AS judged_before"
        )
        max_request_id = F.greatest("last_request_id", "judged_before")
        states_df = states_df.join(previous_df, "trip_id", "left").withColumn(
            "last_request_id", max_request_id
        )
    upsert_state(
        release, TRIP_STATES_TABLE, states_df.drop("judged_before"), ["trip_id"]
    )
