"""Test reconciliation jobs on small datasets against hand-computed results."""

from datetime import datetime
from decimal import Decimal

from coachyard.plans.members.accounts import member_spending
from coachyard.plans.quality.keys import check_primary_keys
from coachyard.plans.reconciliation.money import (
    company_revenue_reconciliation,
    payment_reconciliation,
    refund_reconciliation,
)
from coachyard.plans.reconciliation.seats import (
    double_sold_seats,
    seat_inventory_reconciliation,
)
from coachyard.plans.shops.rent import shop_rent_arrears
from coachyard.plans.staff.people import leave_reconciliation
from tests.support import NOON, make_records, staged, collect_sorted


def test_reconciles_ledger_accrued_and_reported_revenue(spark, make_station):
    source = make_station(
        companies=make_records("company_id company_revenue", (1, 500), (2, -7)),
        buses=[{}],
        trips=make_records("trip_id trip_status", (1, "end"), (2, "End"), (3, "End ")),
        tickets=make_records(
            "ticket_id trip_id price", (1, 1, 100), (2, 1, 40), (3, 1, 10), (4, 3, 9)
        ),
        booking_details=make_records(
            "booking_id ticket_id extension_id refund_id status",
            (1, 1, None, None, "Expired"),
            (1, 2, 1, 1, "Refunded"),
            (1, 3, 1, 99, "Booked"),
            (9, 3, 1, 1, "Booked"),
            (1, 4, 1, 1, "Booked"),
        ),
        bookings=[{}],
        ticket_extensions=[{"extension_fees": 5}],
        refunds=[{"refund_amount": 20}],
    )
    accrued, reported = 100 + 25 + 15, 25 - 5
    assert collect_sorted(company_revenue_reconciliation(spark, source)) == [
        (1, 2, 500, accrued, reported, 360, 120),
        (2, 0, -7, 0, 0, -7, 0),
    ]


def test_reconciles_payments_with_fares_to_the_cent(spark, make_station):
    source = make_station(
        payments=make_records(
            "payment_id payment_amount", (1, 20), (2, 9.99), (3, 10.01), (4, 0), (6, 0)
        ),
        bookings=make_records(
            "booking_id payment_id", (0, 1), (1, 1), (2, 2), (3, 3), (5, 5), (6, 6)
        ),
        booking_details=make_records(
            "booking_id ticket_id", *((n, 1) for n in (0, 1, 2, 3, 5)), (1, 9)
        ),
        tickets=[{"price": 10}],
    )
    assert collect_sorted(payment_reconciliation(spark, source)) == [
        (2, "UNDERPAID", 1, Decimal("9.99"), 10, Decimal("-0.01")),
        (3, "OVERPAID", 1, Decimal("10.01"), 10, Decimal("0.01")),
        (4, "NO_BOOKING", 0, 0, 0, 0),
        (5, "NO_PAYMENT", 1, None, 10, None),
    ]


def test_reports_first_failed_check_per_refund(spark, make_station):
    source = make_station(
        refunds=make_records(
            "refund_id refund_amount refund_method",
            *[(2, 5, "Card"), (3, 11, "Card"), (4, 10, "Card"), (5, 10, "Cash ")],
            *[(6, 20, "CASH"), (7, 10, "Card")],
        ),
        booking_details=make_records(
            "ticket_id refund_id status booking_id",
            *[(1, 1, "Booked"), (3, 3, "Booked"), (4, 4, "Booked"), (5, 5, "refunded")],
            *[(6, 6, "Refunded"), (0, 6, "Refunded"), (7, 7, "Refunded", 99)],
        ),
        tickets=[{"ticket_id": n, "price": 10} for n in range(8)],
        bookings=[{}],
        payments=[{"payment_method": "Cash"}],
    )
    assert collect_sorted(refund_reconciliation(spark, source)) == [
        (1, "NO_REFUND", 1, None, 10),
        (2, "NO_LINE", 0, 5, 0),
        (3, "OVER_FARE", 1, 11, 10),
        (4, "NOT_MARKED", 1, 10, 10),
        (5, "OTHER_METHOD", 1, 10, 10),
    ]


def test_reconciles_seat_counts_with_available_tickets_and_capacity(
    spark, make_station
):
    source = make_station(
        buses=[{"bus_capacity": 2}],
        trips=make_records(
            "trip_id available_seats bus_id", (1, 1), (2, 3), (3, 0, 9), (4, 5), (5, 0)
        ),
        tickets=make_records(
            "ticket_id trip_id", (1, 1), (2, 1), (3, 2), (4, 2), (5, 2), (6, 3)
        ),
        booking_details=make_records(
            "booking_id ticket_id refund_id", (1, 1), (2, 1), (3, 2, 7)
        ),
    )
    assert collect_sorted(seat_inventory_reconciliation(spark, source)) == [
        (2, 3, 3, 3, 0, 1),
        (3, 0, 1, 1, -1, None),
        (4, 5, 0, 0, 5, 0),
    ]


def test_detects_double_sold_seats_on_same_or_different_tickets(spark, make_station):
    seats = ["S1", "S2", "S2", "s2", "S3", "OPEN"]
    source = make_station(
        tickets=make_records("ticket_id seat_no", *enumerate(seats)),
        booking_details=make_records(
            "ticket_id booking_id refund_id",
            *[
                (0, 8),
                (0, 7),
                (1, 5),
                (2, 5),
                (3, 4),
                (4, 1, 1),
                (4, 2),
                (5, 1),
                (5, 2),
            ],
        ),
    )
    assert collect_sorted(double_sold_seats(spark, source)) == [
        (1, "S1", 2, 1, 2, 7),
        (1, "S2", 2, 2, 1, 5),
    ]


def test_member_spending_is_net_and_may_be_negative(spark, make_station):
    later_date = datetime(2025, 4, 1)
    source = make_station(
        bookings=make_records(
            "booking_id member_id booking_date_time", (1, 1), (2, 1, later_date), (3, 2)
        ),
        booking_details=make_records(
            "booking_id ticket_id extension_id refund_id",
            (1, 1, 1, 1),
            (1, 2, None, 1),
            (3, 9, 1),
        ),
        tickets=make_records("ticket_id price", (1, 10), (2, 20)),
        ticket_extensions=[{"extension_fees": 5}],
        refunds=[{"refund_amount": 25}],
    )
    assert collect_sorted(member_spending(spark, source)) == [
        (1, 2, later_date, 2, -15),
        (2, 1, NOON, 0, 0),
    ]


def test_primary_key_check_compares_typed_values_and_ignores_redeliveries(
    spark, make_station
):
    rows = [
        staged(1, "buses", bus_id="007", bus_plate=None),
        staged(2, "buses", bus_id=8),
        staged(2, "buses", bus_id=8),
        staged(3, "buses", bus_id="7x"),
        staged(5, "driver_lists", trip_id=3, driver_id=4),
        staged(4, "driver_lists", trip_id="03", driver_id=4),
        staged(6, "driver_lists", trip_id=4, driver_id=3),
        staged(7, "shops", shop_id=7),
    ]
    source = make_station(buses=[{"bus_id": 7}], staged_rows=rows)
    assert collect_sorted(check_primary_keys(spark, source)) == [
        ("buses", "7", 1, 1, 1),
        ("driver_lists", "3|4", 0, 2, 4),
    ]


def test_arrears_aging_includes_only_unpaid_bills(spark, make_station):
    bills = make_records(
        "rental_collection_id shop_id collection_status collection_amount issued_date",
        (1, 1, "paid", 100, "01/01/2020"),
        (2, 1, "Overdue", 30, "01/01/2026 23:00:00"),
        (3, 1, "Pending", 12, "20/01/2026"),
        (3, 1, "Paid", 12, "20/01/2026"),
        (4, 2, "Paid", 50, "20/01/2026"),
    )
    rows = [staged(n, "rental_collections", **bill) for n, bill in enumerate(bills)]
    arrears_df = shop_rent_arrears(spark, make_station(staged_rows=rows))
    assert collect_sorted(arrears_df) == [(1, 3, 142, 2, 42, 31)]


def test_approved_leave_is_attributed_to_start_year(spark, make_station):
    applications = make_records(
        "leave_application_id staff_id leave_application_status total_days from_date",
        (1, 1, "Approved", 3, "30/12/2025"),
        (2, 1, "approved", 2, "01/06/2025"),
        (3, 2, "Rejected", 5, "01/06/2025"),
        (4, 3, "Approved", 4, "01/01/2026"),
    )
    credit = dict(leave_credit_year=2025, used_credits=5, remaining_credits=9)
    rows = [
        staged(n, "leave_applications", **row) for n, row in enumerate(applications)
    ]
    rows += [staged(10 + n, "leave_credits", staff_id=n, **credit) for n in (1, 2)]
    assert collect_sorted(
        leave_reconciliation(spark, make_station(staged_rows=rows))
    ) == [
        (2025, 1, 2, 5, 0),
        (2026, 1, 3, None, 4),
    ]
