"""Individual steps of the request jobs, for dry-running a batch or rebuilding one table from it."""

from pyspark.sql import DataFrame, SparkSession

from coachyard.defaults import RUN_TIME
from coachyard.functions.statuses import MINIMUM_PASSENGERS
from coachyard.functions.times import DatetimeLike
from coachyard.operators import effects
from coachyard.operators.rules import CANCEL, STATUS, TICKETS
from coachyard.operators.verdicts import (
    STATUS_VERDICT_COLUMNS,
    TICKET_VERDICT_COLUMNS,
    VERDICT_COLUMNS,
    get_first_cancellations,
    validate_feed,
    get_lines_to_refund,
)
from coachyard.sources.releases import JobOutput, Release
from coachyard.sources.scratch import materialize
from coachyard.sources.station import Station


def validate_cancellations(spark: SparkSession, source: str) -> DataFrame:
    """Validate cancellations and compute their refund totals without applying them."""
    verdicts = _validate_requests(Station.open(spark, source), CANCEL)
    return verdicts.select(*VERDICT_COLUMNS, "refund_count", "refund_total")


def validate_ticket_requests(spark: SparkSession, source: str) -> DataFrame:
    """Validate ticket requests without applying them."""
    return _validate_requests(Station.open(spark, source), TICKETS).selectExpr(
        *TICKET_VERDICT_COLUMNS
    )


def validate_status_changes(
    spark: SparkSession, source: str, *, minimum: int = MINIMUM_PASSENGERS
) -> DataFrame:
    """Validate status changes without applying them."""
    return _validate_requests(Station.open(spark, source), STATUS, minimum).selectExpr(
        *STATUS_VERDICT_COLUMNS
    )


def cancellation_refunds(
    spark: SparkSession, source: str, *, run_time: DatetimeLike = RUN_TIME
) -> DataFrame:
    """Build full-fare refunds for the feed's cancellations, with new consecutive ids."""
    station = Station.open(spark, source)
    lines_to_refund = get_lines_to_refund(
        station, get_first_cancellations(station["trip_requests"])
    )
    return effects.build_refunds(lines_to_refund, station.next_id("refunds"), run_time)


def mark_refunded(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    run_time: DatetimeLike = RUN_TIME
) -> DataFrame:
    """Rewrite the booking lines, linking those cancelled by the feed to their new refunds."""
    station = Station.open(spark, source)

    def write(release: Release) -> None:
        lines_to_refund = get_lines_to_refund(
            station, get_first_cancellations(station["trip_requests"])
        )
        refunds = effects.write_refunds(
            release, lines_to_refund, run_time, mark_lines=False
        )
        updated_lines = effects.lines_after_refunds(station["booking_details"], refunds)
        release.replace("booking_details", updated_lines)

    published = JobOutput(station, output, "mark_refunded", run_time=run_time).publish(
        write
    )
    issued_refunds = published.written(effects.ISSUED_REFUNDS)
    return effects.flag_refunded(published["booking_details"], issued_refunds)


def expand_tickets(spark: SparkSession, source: str) -> DataFrame:
    """Expand accepted ticket requests into one labelled ticket per seat, with new consecutive ids."""
    station = Station.open(spark, source)
    return effects.build_tickets(
        _validate_requests(station, TICKETS), station.next_id("tickets")
    )


def accrue_bus_distance(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Add the distance of scheduled trips ended by status requests to each bus's odometer."""
    station = Station.open(spark, source)

    def write(release: Release) -> None:
        effects.write_buses(release, station, _validate_requests(station, STATUS))

    published = JobOutput(station, output, "accrue_bus_distance").publish(write)
    return published.written(effects.BUS_ACCRUALS).select(
        "bus_id", "ended_trips", "added_distance", "travelled_distance"
    )


def accrue_company_revenue(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Credit each company with the net revenue of scheduled trips ended by status requests.

    Companies whose resulting revenue is negative are also written to ``overdrawn_companies``.
    """
    station = Station.open(spark, source)

    def write(release: Release) -> None:
        accrued_verdicts = materialize(
            _validate_requests(station, STATUS).filter("accrued")
        )
        effects.write_companies(release, station, accrued_verdicts)

    published = JobOutput(station, output, "accrue_company_revenue").publish(write)
    return published.written(effects.COMPANY_ACCRUALS).select(
        "company_id", "ended_trips", "added_revenue", "company_revenue"
    )


def _validate_requests(
    station: Station, kind: str, minimum: int = MINIMUM_PASSENGERS
) -> DataFrame:
    return validate_feed(station, station["trip_requests"], [kind], minimum).verdicts
