"""Test metrics and report statements against hand-computed values."""

import re
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest
from coachyard.plans.metrics import trips as metrics
from coachyard.plans.metrics.views import query_metric_views
from coachyard.plans.reports import fares, revenue
from tests.support import collect_sorted, write_station

ROUTE = {"start_terminal": "Ash", "end_terminal": "Birch"}
REPORT_SEPARATOR = "=" * 120
END_OF_REPORT = "=" * 54 + "End Of Report" + "=" * 53


@pytest.fixture(scope="module")
def one_trip(tmp_path_factory) -> str:
    """A completed 100 km trip with three passengers, two refunded lines and an unsold ticket."""
    return write_station(
        tmp_path_factory.mktemp("one_trip"),
        companies=[{"company_name": "Acme"}],
        buses=[{"bus_type": "Sleeper"}],
        trips=[{**ROUTE, "distance": 100, "available_seats": 7, "trip_status": "End"}],
        tickets=[{"ticket_id": n, "price": 10 + 10 * n} for n in range(1, 7)],
        bookings=[{}],
        booking_details=[
            {"ticket_id": 1},
            {"ticket_id": 2, "status": "transferred"},
            {"ticket_id": 3, "extension_id": 1},
            {"ticket_id": 4, "status": "Refunded", "refund_id": 1},
            {"ticket_id": 5, "status": "Refunded", "refund_id": 2, "extension_id": 1},
        ],
        ticket_extensions=[{"extension_fees": 5}],
        refunds=[
            {"refund_id": 1, "refund_amount": 35},
            {"refund_id": 2, "refund_amount": 1299.5},
        ],
    )


def read_report_lines(output: str) -> list[str]:
    part_files = sorted(Path(output).glob("report/*/part-*"))
    return "".join(path.read_text() for path in part_files).splitlines()


def test_computes_load_factor_and_yield(spark, one_trip):
    assert collect_sorted(metrics.low_load_report(spark, one_trip)) == [
        (1, "Ash -> Birch", "Acme", "Sleeper", 0.3)
    ]
    assert collect_sorted(metrics.trip_yield(spark, one_trip))[0][2:] == (
        90,
        3,
        300,
        0.3,
    )
    assert metrics.low_load_report(spark, one_trip, threshold=0.3).isEmpty()


def test_revenue_summary_includes_regular_sales_only_with_all_lines(spark, one_trip):
    total_net_revenue = 200 + 10 - Decimal("1334.5")
    assert collect_sorted(metrics.trip_net_revenue(spark, one_trip)) == [
        (1, total_net_revenue)
    ]
    assert collect_sorted(revenue.revenue_summary(spark, one_trip, all_lines=True)) == [
        (total_net_revenue, 1)
    ]
    assert collect_sorted(revenue.revenue_summary(spark, one_trip)) == [
        (Decimal("-1234.5"), 1)
    ]


@pytest.mark.parametrize(
    "end, rows",
    [("10/03/2025", 0), ("10/03/2025 12:00:00", 1), (datetime(2025, 10, 3), 1)],
)
def test_end_date_without_time_defaults_to_midnight(spark, one_trip, end, rows):
    assert (
        metrics.yield_report(spark, one_trip, start="1/3/2025", end=end).count() == rows
    )


def test_rejects_month_first_date(spark, one_trip):
    with pytest.raises(ValueError):
        metrics.yield_report(spark, one_trip, end="12/31/2025")


def test_revenue_statement(spark, one_trip, output):
    revenue.company_revenue_statements(spark, one_trip, output)
    format_row = "{:<14} {:>25} {:>25} {:>25} {:>27}".format
    assert read_report_lines(output) == [
        *(":" * 120, "", "Company: Acme", "", REPORT_SEPARATOR),
        format_row(
            "Year-Month",
            "Gross Amount",
            "Extension Fees",
            "Refund Amount",
            "Net Revenue",
        ),
        REPORT_SEPARATOR,
        format_row("2025-March", "$60.00", "$5.00", "$1,299.50", "-$1,234.50"),
        *(
            REPORT_SEPARATOR,
            "",
            "Total net revenue: -$1,234.50",
            "",
            "-" * 120,
            "-" * 120,
        ),
        *(
            "",
            "Total revenue: -$1,234.50",
            "Total number of companies: 1",
            "",
            END_OF_REPORT,
        ),
    ]


@pytest.mark.parametrize(
    "job, totals",
    [
        (
            revenue.company_revenue_statements,
            ["Total revenue: $0.00", "Total number of companies: 0"],
        ),
        (fares.route_fare_statements, ["Total number of routes: 0"]),
    ],
)
def test_empty_period_writes_only_footer(spark, one_trip, output, job, totals):
    job(spark, one_trip, output, start="01/01/2020", end="31/12/2020")
    assert read_report_lines(output) == ["", *totals, "", END_OF_REPORT]


@pytest.mark.parametrize("calendar_order", [False, True])
def test_fare_statement_uses_rounded_weighted_averages(
    spark, make_station, output, calendar_order
):
    source = make_station(
        trips=[
            {**ROUTE, "trip_id": m, "trip_date_time": datetime(2025, m, 5)}
            for m in (1, 2)
        ],
        tickets=[
            {"ticket_id": n, "trip_id": trip_id, "price": price}
            for n, (trip_id, price) in enumerate(
                [(1, 10.02), (2, 30), (2, 30), (2, 30)]
            )
        ],
    )
    fares.route_fare_statements(
        spark, source, output, start="01/01/2025", calendar_order=calendar_order
    )
    months = [["2025-January", "$10.02"], ["2025-February", "$30.00"]]
    lines = read_report_lines(output)
    assert [line.split() for line in lines[7:9]] == (
        months if calendar_order else months[::-1]
    )
    assert "Average Fares over period (01/01/2025-31/12/2025): $25.01" in lines


def test_report_preserves_order_across_part_files(spark, awkward, output, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    lines_df = fares.route_fare_statements(spark, awkward, output)
    assert len(list(Path(output).glob("report/*/part-*"))) > 1
    assert read_report_lines(output) == [
        text for _, _, text in collect_sorted(lines_df)
    ]


def test_metric_views_are_sorted(spark, awkward):
    trips = metrics.low_load_trips(spark, awkward).collect()
    sort_keys = [(-trip.passenger_count, trip.empty_seats) for trip in trips]
    yields = [
        row.revenue_per_km for row in metrics.trip_yield(spark, awkward).collect()
    ]
    non_null_yields = [value for value in yields if value is not None]
    assert sort_keys == sorted(sort_keys)
    assert yields[: len(non_null_yields)] == sorted(non_null_yields, reverse=True)


def test_sql_can_query_tables_and_views(spark, one_trip):
    sql = "SELECT bus_type, empty_seats FROM low_load_trips NATURAL JOIN trips NATURAL JOIN buses"
    assert collect_sorted(query_metric_views(spark, one_trip, sql=sql)) == [
        ("Sleeper", 7)
    ]
