"""Tests for the insert, update and delete operators on tables other than trips."""

from datetime import datetime

import pytest

from coachyard import Station
from coachyard.operators.edits import (
    apply_defaults,
    delete_rows,
    insert_rows,
    update_rows,
)
from coachyard.schema.tables import (
    BOOKING_DETAILS,
    BUSES,
    LEAVE_CREDITS,
    STAFFS,
    TICKET_EXTENSIONS,
    TRIPS,
)
from tests.support import make_df, collect_sorted

NOW = datetime(2026, 2, 1, 9, 30)


def test_defaults_fill_omitted_columns_only(spark):
    df = make_df(spark, "extension_id extension_fees", [(1, None), (2, 7)])
    result_df = apply_defaults(df, TICKET_EXTENSIONS, NOW)
    assert collect_sorted(result_df, "extension_fees", "apply_date", "extend_to") == [
        (None, datetime(2026, 2, 1), None),
        (7, datetime(2026, 2, 1), None),
    ]


def test_insert_with_composite_key_and_nullable_foreign_keys(spark, make_station):
    tickets = [{"ticket_id": n} for n in range(1, 9)]
    source = make_station(bookings=[{}], tickets=tickets, booking_details=[{}])
    station = Station.open(spark, source)
    cases = [
        (1, "Ann", None, "DUPLICATE_KEY"),
        (2, "Ann", None, "LOADED"),
        (2, "Bob", None, "DUPLICATE_KEY"),
        (3, "", None, "NULL_VALUE"),
        (4, "x" * 51, None, "MISFIT"),
        (5, "Ann", 77, "NO_PARENT"),
        (9, "Ann", None, "NO_PARENT"),
    ]
    rows = [(n, 1, "card", *case[:3]) for n, case in enumerate(cases)]
    rows = make_df(
        spark, "row_id booking_id passenger_ic ticket_id passenger_name refund_id", rows
    )
    result = insert_rows(station, BOOKING_DETAILS, rows, NOW)
    assert collect_sorted(result.verdicts, "row_id", "outcome") == [
        (n, c[3]) for n, c in enumerate(cases)
    ]
    assert collect_sorted(
        result.table, "ticket_id", "passenger_name", "status", "inserted"
    ) == [
        (1, "x", "Booked", False),
        (2, "Ann", "Booked", True),
    ]


def test_update_reports_violated_constraint(spark, make_station):
    buses = [{"bus_id": n, "travelled_distance": 10, "bus_cc": -1} for n in range(1, 6)]
    station = Station.open(
        spark, make_station(buses=buses, companies=[{"company_id": 2}])
    )
    updates = [
        (1, 2, 0.25),
        (2, 2, -10.01),
        (3, 2, 1e8),
        (4, 3, 0.0),
        (5, None, 0.0),
        (6, 2, 0.0),
    ]
    result = update_rows(
        station,
        BUSES,
        make_df(spark, "bus_id company_id travelled_distance", updates),
        assign=["company_id"],
        increment=["travelled_distance"],
    )
    assert collect_sorted(result.rejects) == [
        (2, "REJECTED", "CHECK_FAILED"),
        (3, "REJECTED", "MISFIT"),
        (4, "REJECTED", "NO_PARENT"),
        (5, "REJECTED", "NULL_VALUE"),
        (6, "NOT_FOUND", None),
    ]
    assert result.table.dtypes == station["buses"].dtypes
    assert collect_sorted(
        result.table, "bus_id", "company_id", "travelled_distance"
    ) == [
        (1, 2, 10.25),
        *((n, 1, 10) for n in range(2, 6)),
    ]


def test_update_enforces_multi_column_check_constraints(spark):
    rows = [(2025, 1, staff_id, 14, 4, 10) for staff_id in (1, 2)]
    credits_df = make_df(spark, " ".join(LEAVE_CREDITS.columns), rows)
    column_names = (
        "leave_credit_year leave_type_id staff_id used_credits remaining_credits"
    )
    result = update_rows(
        Station(spark).with_tables(leave_credits=credits_df),
        LEAVE_CREDITS,
        make_df(spark, column_names, [(2025, 1, 1, 2, -2), (2025, 1, 2, 2, 0)]),
        increment=["used_credits", "remaining_credits"],
    )
    assert collect_sorted(result.verdicts, "staff_id", "reason") == [
        (1, None),
        (2, "CHECK_FAILED"),
    ]


@pytest.mark.parametrize("column", ["trip_status", "trip_id", "colour"])
def test_update_rejects_protected_or_unknown_columns(spark, column):
    with pytest.raises(ValueError):
        update_rows(Station(spark), TRIPS, spark.range(1), assign=[column])


def test_self_reference_does_not_block_delete(spark):
    staff_rows = [
        (n, "x", "x", "x", manager_id) for n, manager_id in [(1, 1), (2, 1), (3, 3)]
    ]
    station = Station(spark).with_tables(
        staffs=make_df(spark, " ".join(STAFFS.columns), staff_rows)
    )
    result = delete_rows(
        station, STAFFS, make_df(spark, "staff_id", [(1,), (3,), (3,), (4,)])
    )
    assert collect_sorted(result.verdicts, "staff_id", "outcome") == [
        (1, "HAS_CHILDREN"),
        (3, "DELETED"),
        (4, "NOT_FOUND"),
    ]
    assert collect_sorted(result.table, "staff_id") == [(1,), (2,)]
