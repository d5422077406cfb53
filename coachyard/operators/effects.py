"""Apply accepted requests to the station's tables.

Declared tables receive only their schema columns. Row lineage is written to separate tables.
"""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coachyard.functions.money import cast_to_total, total
from coachyard.functions.times import DatetimeLike, moment
from coachyard.operators.audit import build_audit_rows
from coachyard.operators.integrity import exceeds_size_sql
from coachyard.operators.joins import sparse_left_join
from coachyard.operators.numbering import assign_ids
from coachyard.operators.rules import CANCEL, STATUS, TICKETS
from coachyard.operators.sales import net_revenue_by_trip, materialize_for_trips
from coachyard.schema.model import Table
from coachyard.schema.tables import TABLES, TRIPS, TRIPS_AUDIT
from coachyard.sources.releases import Release
from coachyard.sources.station import Station

ISSUED_TICKETS = "issued_tickets"
ISSUED_REFUNDS = "issued_refunds"
BUS_ACCRUALS = "bus_accruals"
COMPANY_ACCRUALS = "company_accruals"
LINE_KEY = ["booking_id", "ticket_id"]
REFUND_BUCKETS = 4096


def build_refunds(owed: DataFrame, first_id: int, run_time: DatetimeLike) -> DataFrame:
    """Build refunds from refundable booking lines, each with its cancellation ``request_id``."""
    numbered = assign_ids(
        owed, "refund_id", ["request_id", "booking_id", "ticket_id"], first_id
    )
    return numbered.withColumn("refund_date_time", moment(run_time)).selectExpr(
        "refund_id",
        "request_id",
        "trip_id",
        "booking_id",
        "ticket_id",
        "refund_date_time",
        "refund_amount",
        "refund_method",
    )


def lines_after_refunds(lines: DataFrame, refunds: DataFrame) -> DataFrame:
    """Return all booking lines, setting ``refund_id`` and the Refunded status on refunded ones."""
    refund_ids = refunds.selectExpr(*LINE_KEY, "refund_id AS new_refund_id")
    updates = {
        "status": F.expr("if(new_refund_id IS NULL, status, 'Refunded')"),
        "refund_id": F.expr("coalesce(new_refund_id, refund_id)"),
    }
    return (
        sparse_left_join(lines, refund_ids, LINE_KEY)
        .withColumns(updates)
        .drop("new_refund_id")
    )


def flag_refunded(lines: DataFrame, refunds: DataFrame) -> DataFrame:
    """Add ``newly_refunded`` to the output of ``lines_after_refunds`` for the same refunds.

    Every refund must match a line. The refund id alone is not sufficient, because a line may have
    referenced that id before the refund existed. Lines and refunds are therefore counted per bucket
    of new refund ids, and only buckets with more lines than refunds are joined.
    """
    min_id, max_id = refunds.agg(F.min("refund_id"), F.max("refund_id")).first()
    in_range = F.col("refund_id").between(min_id, max_id)
    bucket = F.col("refund_id") % REFUND_BUCKETS
    line_counts, refund_counts = (
        df.filter(in_range).groupBy(bucket).count() for df in (lines, refunds)
    )
    mismatched_buckets = [
        bucket_id for bucket_id, _ in line_counts.subtract(refund_counts).collect()
    ]
    is_ambiguous = (
        in_range & bucket.isin(mismatched_buckets)
        if mismatched_buckets
        else F.lit(False)
    )

    flags = refunds.filter(is_ambiguous).selectExpr(*LINE_KEY, "true AS newly_refunded")
    joined = lines.filter(is_ambiguous).join(flags, LINE_KEY, "left")
    unambiguous = lines.filter(~is_ambiguous.eqNullSafe(True)).withColumn(
        "newly_refunded", in_range
    )
    return joined.unionByName(unambiguous).fillna(False, ["newly_refunded"])


def build_tickets(verdicts: DataFrame, first_id: int) -> DataFrame:
    """Build one ticket per seat in accepted ticket requests, continuing the trip's seat numbers."""
    accepted = verdicts.filter(f"accepted AND request_kind = '{TICKETS}'")
    seats = accepted.selectExpr(
        "price",
        "trip_id",
        "request_id",
        "explode(sequence(seats_before + 1, seats_after)) AS seat",
    )
    return assign_ids(seats, "ticket_id", ["request_id", "seat"], first_id).selectExpr(
        "ticket_id", "concat('S', seat) AS seat_no", "price", "trip_id", "request_id"
    )


def get_final_trip_states(verdicts: DataFrame) -> DataFrame:
    """Return ``status_after`` and ``seats_after`` from each trip's latest accepted request."""
    latest = F.expr("max_by(struct(status_after, seats_after), request_id) AS last")
    return (
        verdicts.filter("accepted")
        .groupBy("trip_id")
        .agg(latest)
        .select("trip_id", "last.*")
    )


def trips_after(trips: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return all trips, with status and available seats updated by the accepted requests."""
    updates = {
        "trip_status": F.coalesce("status_after", "trip_status"),
        "available_seats": F.coalesce("seats_after", "available_seats"),
    }
    states = get_final_trip_states(verdicts)
    return (
        trips.join(states, "trip_id", "left")
        .withColumns(updates)
        .selectExpr(*TRIPS.columns)
    )


def build_request_history(
    trips: DataFrame, verdicts: DataFrame, first_id: int, run_time: DatetimeLike
) -> DataFrame:
    """Build one audit row per accepted request, with the trip's before and after images."""

    def row_image_sql(suffix: str) -> str:
        state = {
            "trip_status": f"status_{suffix}",
            "available_seats": f"seats_{suffix}",
        }
        return f"struct({', '.join(f'{state.get(c, c)} AS {c}' for c in TRIPS.attributes)})"

    numbered = assign_ids(
        verdicts.filter("accepted"), "trips_audit_id", ["request_id"], first_id
    )
    changes = numbered.join(trips, "trip_id").selectExpr(
        "trips_audit_id",
        "trip_id",
        "'UPDATE' AS trans_action",
        f"{row_image_sql('before')} AS old_row",
        f"{row_image_sql('after')} AS new_row",
        "user_id",
    )
    return build_audit_rows(changes.withColumn("changed_at", moment(run_time)))


def accrue_bus_mileage(station: Station, verdicts: DataFrame) -> DataFrame:
    """Return all buses, adding the mileage of the scheduled trips ended in ``verdicts``."""
    ended_trips = verdicts.filter("accrued").join(station["trips"], "trip_id")
    increments = ended_trips.selectExpr("bus_id", "distance AS amount")
    return _increment_balances(
        station, TABLES["buses"], increments, "travelled_distance", "added_distance"
    )


def accrue_company_revenue(
    station: Station, verdicts: DataFrame, revenue: DataFrame | None = None
) -> DataFrame:
    """Return all companies, adding the net revenue of the scheduled trips ended in ``verdicts``.

    A trip can be cancelled, refunded, rescheduled and ended in one run. Those refunds are not yet
    in ``station``, so they are subtracted here. Pass per-trip ``revenue`` if already computed.
    """
    ended_trips = verdicts.filter("accrued").select("trip_id")
    if revenue is None:
        revenue = net_revenue_by_trip(materialize_for_trips(station, ended_trips))
    refund_totals = verdicts.filter("refund_count > 0").select(
        "trip_id", "refund_total"
    )
    increments = (
        ended_trips.join(revenue, "trip_id", "left")
        .join(refund_totals, "trip_id", "left")
        .join(station["trips"], "trip_id")
        .join(station["buses"], "bus_id")
        .selectExpr(
            "company_id", "zeroifnull(net_revenue) - zeroifnull(refund_total) AS amount"
        )
    )
    return _increment_balances(
        station, TABLES["companies"], increments, "company_revenue", "added_revenue"
    )


def _increment_balances(
    station: Station,
    table: Table,
    trips: DataFrame,
    balance_column: str,
    delta_column: str,
) -> DataFrame:
    """Add trip amounts to each balance without capping it. ``breach`` flags out-of-range values."""
    totals = trips.groupBy(*table.key)
    totals = totals.agg(
        F.count("*").alias("ended_trips"), total("amount").alias(delta_column)
    )
    updates = {
        "ended_trips": F.zeroifnull("ended_trips"),
        delta_column: cast_to_total(delta_column),
        balance_column: cast_to_total(f"{balance_column} + zeroifnull({delta_column})"),
    }
    breach_sql = f"""CASE WHEN {balance_column} < 0 THEN 'NEGATIVE'
                      WHEN {exceeds_size_sql(table[balance_column])} THEN 'OVERFLOW' END AS breach"""
    updated = station[table.name].join(totals, table.key, "left").withColumns(updates)
    return updated.selectExpr("*", breach_sql)


def write_buses(release: Release, station: Station, verdicts: DataFrame) -> None:
    """Write the updated buses and their mileage accruals."""
    accruals = release.replace(BUS_ACCRUALS, accrue_bus_mileage(station, verdicts))
    release.replace("buses", accruals.select(*TABLES["buses"].columns))


def write_companies(
    release: Release,
    station: Station,
    verdicts: DataFrame,
    revenue: DataFrame | None = None,
) -> None:
    """Write the updated companies, their revenue accruals, and the overdrawn companies."""
    accruals = release.replace(
        COMPANY_ACCRUALS, accrue_company_revenue(station, verdicts, revenue)
    )
    release.concurrently(
        lambda: release.replace(
            "companies", accruals.select(*TABLES["companies"].columns)
        ),
        lambda: release.replace(
            "overdrawn_companies", accruals.filter("breach = 'NEGATIVE'")
        ),
    )


def write_history(
    release: Release, station: Station, verdicts: DataFrame, run_time: DatetimeLike
) -> None:
    """Append audit rows for the accepted requests. ``station`` must hold the pre-update trips."""
    first_id = release.station.next_id(TRIPS_AUDIT.name)
    history = build_request_history(station["trips"], verdicts, first_id, run_time)
    release.append(TRIPS_AUDIT.name, history, first_id)


def write_tickets(release: Release, verdicts: DataFrame) -> None:
    """Append tickets for the accepted ticket requests."""
    first_id = release.station.next_id("tickets")
    tickets = build_tickets(verdicts, first_id)
    release.concurrently(
        lambda: release.append(
            "tickets", tickets.select(*TABLES["tickets"].columns), first_id
        ),
        lambda: release.append(ISSUED_TICKETS, tickets),
    )


def write_refunds(
    release: Release, owed: DataFrame, run_time: DatetimeLike, mark_lines: bool = True
) -> DataFrame:
    """Append and return the refunds owed. If ``mark_lines`` is set, update their booking lines."""
    first_id = release.station.next_id("refunds")
    refunds = build_refunds(owed, first_id, run_time)
    writes = [
        lambda: release.append(
            "refunds", refunds.select(*TABLES["refunds"].columns), first_id
        ),
        lambda: release.append(ISSUED_REFUNDS, refunds),
    ]
    if mark_lines:
        apply_refunds = partial(lines_after_refunds, refunds=refunds)
        writes.append(
            lambda: release.amend(
                "booking_details", refunds.select(*LINE_KEY), apply_refunds
            )
        )
    release.concurrently(*writes)
    return refunds


def write_effects(
    release: Release,
    verdicts: DataFrame,
    refundable_lines: DataFrame | None,
    request_kinds: Collection[str],
    run_time: DatetimeLike,
    revenue: DataFrame | None = None,
) -> None:
    """Write every table that the given request kinds can modify."""
    station = release.station
    changed_trip_ids = verdicts.filter("accepted").select("trip_id")
    writes = [
        lambda: release.amend(
            "trips", changed_trip_ids, partial(trips_after, verdicts=verdicts)
        ),
        partial(write_history, release, station, verdicts, run_time),
    ]
    if TICKETS in request_kinds:
        writes.append(partial(write_tickets, release, verdicts))
    if CANCEL in request_kinds:
        refund_requests = verdicts.filter("refund_count > 0").select(
            "trip_id", "request_id"
        )
        owed = refundable_lines.join(refund_requests, "trip_id")
        writes.append(partial(write_refunds, release, owed, run_time))
    if STATUS in request_kinds:
        writes.append(partial(write_buses, release, station, verdicts))
        writes.append(partial(write_companies, release, station, verdicts, revenue))
    release.concurrently(*writes)
