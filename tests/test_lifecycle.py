"""Tests for trip request validation and the table updates made by accepted requests."""

from datetime import datetime
from itertools import product

import pyarrow.parquet as pq

from coachyard import Station
from coachyard.catalog import load_sql
from coachyard.plans.lifecycle.closing import close_departed_trips
from coachyard.plans.lifecycle.requests import (
    apply_status_changes,
    cancel_trips,
    issue_tickets,
    process_trip_requests,
)
from coachyard.plans.lifecycle.steps import (
    accrue_company_revenue,
    validate_status_changes,
)
from coachyard.plans.metrics.trips import trip_net_revenue, trip_passenger_counts
from tests.support import assert_same_rows, run_sql, to_arrow, collect_sorted

CANCEL = {"request_kind": "CANCEL"}


def make_status_request(status: str | None) -> dict:
    return {"request_kind": "STATUS", "new_status": status}


def seats(quantity: int | None, price: float | None = 12.5) -> dict:
    return {"request_kind": "TICKETS", "quantity": quantity, "price": price}


def build_scenario(*trips: tuple) -> dict[str, list[dict]]:
    """Build tables from (status, seats, regular passengers, extended passengers, requests) tuples.

    Every trip runs 100 km on the same 40-seat bus. A ticket costs 20 and an extension costs 5.
    """
    tables = {
        name: [] for name in ("trips", "tickets", "booking_details", "trip_requests")
    }
    for trip_id, (
        status,
        seat_count,
        regular_count,
        extended_count,
        requests,
    ) in enumerate(trips, 1):
        trip = {"trip_id": trip_id}
        tables["trips"].append(
            dict(trip, trip_status=status, available_seats=seat_count, distance=100)
        )
        for extension_id in [None] * regular_count + [1] * extended_count:
            ticket = {"ticket_id": len(tables["tickets"])}
            tables["tickets"].append({**trip, **ticket, "price": 20})
            tables["booking_details"].append({**ticket, "extension_id": extension_id})
        for request in requests:
            request_id = len(tables["trip_requests"])
            tables["trip_requests"].append(
                {**trip, **request, "request_id": request_id}
            )
    return {
        **tables,
        "companies": [{"company_revenue": 1000}],
        "buses": [{"bus_capacity": 40, "travelled_distance": 500}],
        "bookings": [{}],
        "payments": [{"payment_method": "e-Wallet"}],
        "ticket_extensions": [{"extension_fees": 5}],
    }


def test_status_rules_at_boundary_values(spark, make_station):
    cases = [
        ("Planning", 14, 20, "Scheduled", ("TOO_FEW_SEATS", -20009, False)),
        ("Planning", 15, 0, "scheduled", (None, None, False)),
        ("Planning", 0, 15, "End", (None, None, False)),
        ("Scheduled", 30, 14, "End", ("TOO_FEW_TO_END", -20009, False)),
        ("SCHEDULED", 0, 15, "end", (None, None, True)),
        ("Scheduled", 30, 14, "Scheduled", ("ONLY_CANCEL_ALLOWED", -20010, False)),
        ("Cancelled", 0, 15, "End", (None, None, False)),
        ("Cancelled", 0, 0, "Cancelled", (None, None, False)),
        ("End", 0, 15, "Planning", ("INVALID_STATUS", -20013, False)),
        ("End", 0, 15, "Cancelled", ("ALREADY_ENDED", -20008, False)),
        ("End ", 0, 15, "End", (None, None, False)),
        ("Scheduled", 0, 15, None, ("INVALID_STATUS", -20013, False)),
    ]
    trips = [
        (old, seat_count, passengers, 0, [make_status_request(new)])
        for old, seat_count, passengers, new, _ in cases
    ]
    verdicts = validate_status_changes(spark, make_station(**build_scenario(*trips)))
    actual = collect_sorted(verdicts, "request_id", "reason", "code", "accrued")
    assert [row[1:] for row in actual] == [case[-1] for case in cases]


def test_passenger_minimum_is_configurable(spark, make_station):
    source = make_station(
        **build_scenario(("Scheduled", 0, 3, 0, [make_status_request("End")]))
    )
    assert collect_sorted(
        validate_status_changes(spark, source, minimum=3), "accrued"
    ) == [(True,)]


def test_all_short_request_sequences_match_sequential_processing(spark, make_station):
    request_options = [
        CANCEL,
        make_status_request("Scheduled"),
        make_status_request("Cancelled"),
        make_status_request("end"),
        seats(20),
    ]
    statuses = ["Planning", "scheduled", "cancelled", "Delayed"]
    passenger_counts = [(1, 1), (1, 14), (1, 15)]
    trips = [
        (status, 10, *counts, requests)
        for status, counts, requests in product(
            statuses, passenger_counts, product(request_options, repeat=4)
        )
    ]
    source = make_station(**build_scenario(*trips))
    expected = run_sql(source, load_sql("process_trip_requests"))
    assert_same_rows(process_trip_requests(spark, source), expected)


def test_rejected_request_uses_no_capacity(spark, make_station, output):
    requests = [
        seats(5),
        seats(50),
        seats(3),
        seats(3),
        seats(2**31 - 1),
        seats(0, 0),
        seats(2),
    ]
    source = make_station(**build_scenario(("planning", 30, 0, 0, requests)))
    verdicts = collect_sorted(
        issue_tickets(spark, source, output), "request_id", "reason", "seats_after"
    )
    over_capacity = ("OVER_CAPACITY", None)
    expected = [
        (None, 35),
        over_capacity,
        (None, 38),
        over_capacity,
        over_capacity,
        ("BAD_QUANTITY", None),
        (None, 40),
    ]
    assert [row[1:] for row in verdicts] == expected
    after = Station.open(spark, output)
    assert collect_sorted(after["tickets"]) == [
        (15761 + n, f"S{31 + n}", 12.5, 1) for n in range(10)
    ]
    assert collect_sorted(after["trips"], "trip_status", "available_seats") == [
        ("planning", 40)
    ]
    columns = ("trips_audit_id", "available_seats", "new_available_seats")
    audit_rows = collect_sorted(after["trips_audit"], *columns)
    assert audit_rows == [(100000, 30, 35), (100001, 35, 38), (100002, 38, 40)]


def test_cancellation_refunds_unextended_tickets_once(spark, make_station, output):
    source = make_station(**build_scenario(("Scheduled", 7, 2, 1, [CANCEL, CANCEL])))
    now = datetime(2026, 5, 4, 3, 2, 1)
    assert collect_sorted(cancel_trips(spark, source, output, run_time=now)) == [
        (0, 1, True, None, None, 2, 40),
        (1, 1, False, "ALREADY_CANCELLED", -20002, 0, 0),
    ]
    after = Station.open(spark, output)
    assert collect_sorted(after["refunds"]) == [
        (10555, now, 20, "e-Wallet"),
        (10556, now, 20, "e-Wallet"),
    ]
    assert collect_sorted(
        after["booking_details"], "ticket_id", "status", "refund_id"
    ) == [
        (0, "Refunded", 10555),
        (1, "Refunded", 10556),
        (2, "Booked", None),
    ]
    assert collect_sorted(after["trips"], "trip_status", "available_seats") == [
        ("CANCELLED", 7)
    ]
    audit_rows = collect_sorted(
        after["trips_audit"], "trip_status", "new_trip_status", "trans_time"
    )
    assert audit_rows == [("Scheduled", "CANCELLED", "03:02:01")]


def test_revenue_accrues_net_of_refunds_made_earlier_in_the_run(
    spark, make_station, output
):
    requests = [
        CANCEL,
        make_status_request("Scheduled"),
        CANCEL,
        make_status_request("Scheduled"),
        make_status_request("End"),
        CANCEL,
    ]
    source = make_station(**build_scenario(("Scheduled", 0, 4, 15, requests)))
    verdicts = process_trip_requests(spark, source, output)
    assert collect_sorted(verdicts, "request_id", "accepted", "passengers_after") == [
        (n, n < 5, 15) for n in range(6)
    ]
    after = Station.open(spark, output)
    assert after["refunds"].count() == 4
    assert collect_sorted(after["buses"], "travelled_distance") == [(600,)]
    assert collect_sorted(after["companies"], "company_revenue") == [(1000 + 15 * 25,)]


def test_output_tables_are_consistent_with_verdicts(
    spark, awkward, awkward_rows, output
):
    verdicts = process_trip_requests(spark, awkward, output)
    after = Station.open(spark, output)
    state_columns = ("status_after", "seats_after", "passengers_after")
    final_states = {
        row[1]: row[2:]
        for row in collect_sorted(verdicts, "request_id", "trip_id", *state_columns)
    }
    trips = after["trips"].join(trip_passenger_counts(spark, output), "trip_id")
    columns = ("trip_id", "trip_status", "available_seats", "passenger_count")
    for trip_id, *actual in collect_sorted(trips, *columns):
        assert trip_id not in final_states or tuple(actual) == final_states[trip_id]

    before = Station.open(spark, awkward)
    expected_revenue = dict(
        collect_sorted(before["companies"], "company_id", "company_revenue")
    )
    ended_trips = (
        after["request_verdicts"].filter("accrued").join(after["trips"], "trip_id")
    )
    accruals = ended_trips.join(after["buses"], "bus_id").join(
        trip_net_revenue(spark, output), "trip_id"
    )
    for company_id, amount in collect_sorted(accruals, "company_id", "net_revenue"):
        if company_id in expected_revenue:
            expected_revenue[company_id] += amount
    assert not accruals.isEmpty()
    for name in (
        "companies",
        "buses",
        "trips",
        "tickets",
        "booking_details",
        "refunds",
    ):
        written_df = spark.read.parquet(*after.paths(name)[-1:])
        assert sorted(written_df.columns) == sorted(before[name].columns)
    assert (
        dict(collect_sorted(after["companies"], "company_id", "company_revenue"))
        == expected_revenue
    )
    assert after["booking_details"].count() == len(awkward_rows["booking_details"])
    assert_same_rows(
        after["trips_audit"], run_sql(awkward, load_sql("audit_trip_requests"))
    )


def test_chained_jobs_apply_each_request_exactly_once(spark, make_station, tmp_path):
    source = make_station(**build_scenario(("Planning", 10, 0, 0, [seats(3)])))
    first_dir, second_dir, third_dir = (
        str(tmp_path / name) for name in ("first", "second", "third")
    )
    next_batch = [seats(3), seats(2), make_status_request("Scheduled")]
    requests_path = str(tmp_path / "later.parquet")
    request_rows = [
        {**request, "request_id": n, "trip_id": 1}
        for n, request in enumerate(next_batch)
    ]
    pq.write_table(to_arrow("trip_requests", request_rows), requests_path)

    verdicts = collect_sorted(issue_tickets(spark, source, first_dir))
    assert collect_sorted(issue_tickets(spark, source, first_dir)) == verdicts
    assert collect_sorted(
        issue_tickets(spark, first_dir, second_dir, requests=requests_path),
        "request_id",
    ) == [(1,)]
    apply_status_changes(spark, second_dir, third_dir, requests=requests_path)

    after = Station.open(spark, third_dir)
    assert collect_sorted(after["trips"], "trip_status", "available_seats") == [
        ("Scheduled", 15)
    ]
    assert collect_sorted(after["tickets"], "ticket_id") == [
        (15761 + n,) for n in range(5)
    ]
    assert collect_sorted(after["trips_audit"], "trips_audit_id") == [
        (100000,),
        (100001,),
        (100002,),
    ]


def test_overdrawn_companies_are_reported(spark, make_station, output):
    tables = build_scenario(("Scheduled", 0, 15, 0, [make_status_request("End")]))
    tables["companies"] = [
        {"company_revenue": -301},
        {"company_id": 2, "company_revenue": 0},
    ]
    accrue_company_revenue(spark, make_station(**tables), output)
    overdrawn = Station.open(spark, output)["overdrawn_companies"]
    assert collect_sorted(overdrawn, "company_id", "company_revenue") == [(1, -1)]


def test_out_of_range_balances_are_reported(spark, make_station, output):
    tables = build_scenario(("Scheduled", 0, 15, 0, [make_status_request("End")]))
    tables["companies"] = [{"company_revenue": 9_999_999_700}, {"company_id": 2}]
    tables["buses"] = [{"travelled_distance": -100.01}]
    apply_status_changes(spark, make_station(**tables), output)
    after = Station.open(spark, output)
    assert collect_sorted(after["company_accruals"], "company_id", "breach") == [
        (1, "OVERFLOW"),
        (2, None),
    ]
    assert collect_sorted(after["bus_accruals"], "added_distance", "breach") == [
        (100, "NEGATIVE")
    ]


def test_closing_departed_trips_is_idempotent(spark, make_station, output):
    source = make_station(
        **build_scenario(("Scheduled", 0, 15, 0, []), ("scheduled", 0, 13, 1, []))
    )
    assert collect_sorted(
        close_departed_trips(spark, source, output, user="night")
    ) == [
        (1, 15, "End", 100, 300, 0, 0),
        (2, 14, "CANCELLED", 0, 0, 13, 260),
    ]
    after = Station.open(spark, output)
    assert collect_sorted(after["buses"], "travelled_distance") == [(600,)]
    assert collect_sorted(after["companies"], "company_revenue") == [(1300,)]
    assert after["booking_details"].join(after["refunds"], "refund_id").count() == 13
    audit_rows = collect_sorted(
        after["trips_audit"], "trip_id", "new_trip_status", "user_id"
    )
    assert audit_rows == [(1, "End", "night"), (2, "CANCELLED", "night")]
    assert close_departed_trips(spark, output).isEmpty()
