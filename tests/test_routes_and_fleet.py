"""Test route, fare, fleet and shift metrics on small datasets against hand-computed values."""

from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from coachyard.plans.fleet.assignment import bus_downsizing
from coachyard.plans.fleet.usage import (
    distance_since_service,
    fleet_utilisation,
    workshop_costs,
)
from coachyard.plans.learning.pricing import fit_fare_by_distance
from coachyard.plans.reports.rollup import revenue_rollup
from coachyard.plans.routes.performance import booking_curve
from coachyard.plans.routes.prices import (
    approx_fare_quantiles,
    fare_outliers,
    route_fare_trend,
)
from coachyard.plans.staff.people import driver_shift_overlaps
from tests.support import NOON, make_records, staged, collect_sorted


def make_tickets(*prices_by_trip: list[float]) -> list[dict]:
    """Build ticket records from per-trip price lists. Ticket IDs start at 0 and trip IDs at 1."""
    fares = [
        (trip_id, price)
        for trip_id, prices in enumerate(prices_by_trip, 1)
        for price in prices
    ]
    return make_records(
        "ticket_id trip_id price", *((n, *fare) for n, fare in enumerate(fares))
    )


def test_rollup_counts_distinct_bookings_at_every_level(spark, make_station):
    source = make_station(
        buses=make_records("bus_id company_id", (1, 7), (2, 8)),
        trips=make_records(
            "trip_id bus_id trip_date_time",
            (1, 1),
            (2, 1, datetime(2025, 4, 1)),
            (3, 2),
            (4, 9),
        ),
        tickets=make_tickets([10, 20], [40], [80], [160]),
        booking_details=make_records(
            "ticket_id booking_id refund_id", (0, 1), (1, 2, 1), (2, 1), (3, 1), (4, 3)
        ),
        refunds=[{"refund_amount": 5}],
    )
    assert collect_sorted(revenue_rollup(spark, source)) == [
        ("7", "2025", 3, 2, 2, 70, 65),
        ("7", "2025-03", 2, 1, 2, 30, 25),
        ("7", "2025-04", 1, 1, 1, 40, 40),
        ("7", "all", 3, 2, 2, 70, 65),
        ("8", "2025", 1, 1, 1, 80, 80),
        ("8", "2025-03", 1, 1, 1, 80, 80),
        ("8", "all", 1, 1, 1, 80, 80),
        ("all", "2025", 4, 3, 2, 150, 145),
        ("all", "2025-03", 3, 2, 2, 110, 105),
        ("all", "2025-04", 1, 1, 1, 40, 40),
        ("all", "all", 4, 3, 2, 150, 145),
    ]


def test_booking_curve_measures_lead_time_in_calendar_days(spark, make_station):
    lead_time_hours = [12, 13, -30, 72]
    source = make_station(
        trips=make_records("trip_id trip_status", (1, "end"), (2, "Scheduled")),
        tickets=make_tickets([10, 20, 30, 40, 99], [99]),
        bookings=make_records(
            "booking_id booking_date_time",
            *enumerate(NOON - timedelta(hours=hours) for hours in lead_time_hours),
        ),
        booking_details=make_records(
            "ticket_id booking_id", *((n, n) for n in range(5)), (5, 0)
        ),
    )
    curve = [row[2:] for row in collect_sorted(booking_curve(spark, source))]
    assert curve == [(0, 2, 20, 1), (1, 1, 20, 0.5), (3, 1, 40, 0.25)]


def test_fare_trend_ratio_is_null_when_prior_period_is_missing_or_zero(
    spark, make_station
):
    months = [(2024, 1), (2024, 11), (2024, 12), (2025, 1), (2025, 3)]
    trips = [(n, datetime(*month, 1)) for n, month in enumerate(months, 1)]
    uppercase_status_trip = (6, datetime(2025, 2, 1), "END")
    source = make_station(
        trips=make_records(
            "trip_id trip_date_time trip_status", *trips, uppercase_status_trip
        ),
        tickets=make_tickets([5, 15], [0], [20], [30], [60], [45]),
    )
    assert [row[2:] for row in collect_sorted(route_fare_trend(spark, source))] == [
        (2024, 1, 2, 10, None, None),
        (2024, 11, 1, 0, None, None),
        (2024, 12, 1, 20, None, None),
        (2025, 1, 1, 30, 1.5, 3),
        (2025, 3, 1, 60, None, None),
    ]


def test_fare_outliers_differ_from_lower_median_by_more_than_5x(spark, make_station):
    source = make_station(
        trips=make_records("trip_id end_terminal", (1, "a"), (2, "A")),
        tickets=make_tickets([-1, 1.99, 2, 10, 20, 30, 50, 50.01], [0, 0, 900]),
    )
    assert collect_sorted(fare_outliers(spark, source)) == [
        (0, 1, -1, 10, "LOW"),
        (1, 1, Decimal("1.99"), 10, "LOW"),
        (7, 1, Decimal("50.01"), 10, "HIGH"),
    ]


def test_fare_quantiles_include_trips_up_to_start_of_end_date(spark, make_station):
    period_end = datetime(2025, 12, 31)
    source = make_station(
        trips=make_records(
            "trip_id trip_date_time",
            (1, period_end),
            (2, period_end + timedelta(seconds=1)),
        ),
        tickets=make_tickets([-3, 0, *[10] * 7, 11, *[12] * 7, 30, 40, 50], [999]),
    )
    assert collect_sorted(approx_fare_quantiles(spark, source)) == [
        ("x", "x", 20, -3, 0, 11, 30, 50)
    ]


def test_fare_regression_handles_regular_and_degenerate_groups(spark, make_station):
    source = make_station(
        buses=make_records(
            "bus_id bus_type", (1, "vip"), (2, "VIP"), (3, "flat"), (4, "single")
        ),
        trips=make_records(
            "trip_id bus_id distance",
            *[(1, 1, 100), (2, 2, 200), (3, 1, 0), (4, 3, 10), (5, 3, 20), (6, 4, 10)],
        ),
        tickets=make_tickets([10, 20], [20, 30], [999], [7], [7], [1, 2]),
    )
    assert collect_sorted(fit_fare_by_distance(spark, source)) == [
        (1, "FLAT", 2, 7, 0, None),
        (1, "SINGLE", 2, None, None, None),
        (1, "VIP", 4, *map(pytest.approx, (5, 0.1, 0.5))),
    ]


def test_downsizing_selects_smallest_sufficient_bus_in_company_fleet_at_departure(
    spark, make_station
):
    source = make_station(
        buses=make_records(
            "bus_id bus_capacity company_id joined_date",
            *[
                (1, 40),
                (2, 1),
                (3, 2, 9),
                (4, 2, 1, NOON + timedelta(seconds=1)),
                (6, 3),
                (5, 3),
            ],
        ),
        trips=make_records(
            "trip_id trip_status available_seats bus_id",
            *[(1, "End", 4), (2, "End", 3), (3, "end", 9, 5)],
        ),
        tickets=make_tickets([1, 1], [1, 1], [1, 1]),
        booking_details=[{"ticket_id": n} for n in range(6)],
    )
    assert collect_sorted(bus_downsizing(spark, source)) == [
        (1, 2, 40, 5, 3),
        (3, 2, 3, None, None),
    ]


def test_utilisation_compares_consecutive_trips_per_bus(spark, make_station):
    trips = make_records(
        "trip_id trip_status start_terminal end_terminal distance trip_date_time bus_id",
        (2, "End", "B", "C", 20, NOON),
        (1, "End", "A", "B", 10, NOON),
        (3, "Cancelled", "C", "c", 99, NOON + timedelta(hours=1)),
        (0, "END", "c", "A", -5, NOON + timedelta(hours=12.5)),
        (4, "End", "A", "B", 7, NOON, 2),
    )
    source = make_station(buses=[{"bus_id": n} for n in (1, 2, 3)], trips=trips)
    assert collect_sorted(fleet_utilisation(spark, source)) == [
        (1, 1, 3, 25, 2, 1, 12.5),
        (2, 1, 1, 7, 1, 0, None),
        (3, 1, 0, 0, 0, 0, None),
    ]


@pytest.fixture
def serviced(make_station) -> str:
    visits = make_records(
        "service_detail_id service_date service_id",
        *[
            (1, "10/03/2025"),
            (2, "10/03/2025"),
            (3, "20/03/2025", 9),
            (1, "15/03/2025"),
        ],
    )
    rows = [staged(n, "service_details", **visit) for n, visit in enumerate(visits)]
    return make_station(
        buses=[{"bus_id": 1}, {"bus_id": 2}],
        trips=make_records(
            "trip_id trip_status trip_date_time distance",
            *((day, "End", datetime(2025, 3, day), day) for day in (2, 9, 10, 19, 20)),
            (11, "Scheduled", datetime(2025, 3, 11), 500),
        ),
        staged_rows=[*rows, staged(9, "services", cost=45)],
    )


def test_trip_at_service_time_counts_towards_next_interval(spark, serviced):
    first_service = datetime(2025, 3, 10)
    second_service = datetime(2025, 3, 20)
    assert collect_sorted(distance_since_service(spark, serviced)) == [
        (1, first_service, 2, None, 2, 11),
        (1, second_service, 1, first_service, 2, 29),
    ]


def test_visit_with_unknown_service_has_zero_cost(spark, serviced):
    assert collect_sorted(workshop_costs(spark, serviced)) == [
        (1, 1, 3, 90, 60, 1.5),
        (2, 1, 0, 0, 0, None),
    ]


def test_shift_overlap_uses_max_end_time_of_preceding_shifts(spark, make_station):
    shift_hours = [(8, 14), (9, 10), (12, 15), (15, 16), (15, 15), (15, 18)]
    rows = [
        staged(
            trip_id,
            "driver_lists",
            trip_id=trip_id,
            start_time=f"10/03/2025 {start:02}:00:00",
            end_time=f"10/03/2025 {end:02}:00:00",
        )
        for trip_id, (start, end) in enumerate(shift_hours)
    ]
    assert collect_sorted(
        driver_shift_overlaps(spark, make_station(staged_rows=rows))
    ) == [
        (1, 1, NOON.replace(hour=9), NOON.replace(hour=14), 3600),
        (1, 2, NOON, NOON.replace(hour=14), 7200),
        (1, 5, NOON.replace(hour=15), NOON.replace(hour=16), 3600),
    ]
