"""Tests for the history jobs, using small change feeds with hand-computed expected results."""

from datetime import date, datetime, timedelta

from coachyard.plans.history.changes import (
    audit_chain_breaks,
    audit_history_by_day,
    status_transition_stats,
    trip_versions,
    trips_as_of,
)
from coachyard.plans.history.passengers import retimed_passengers, stranded_passengers
from tests.support import make_records, collect_sorted


def at(hours: float) -> datetime:
    return datetime(2025, 7, 1) + timedelta(hours=hours)


def feed(*changes: tuple, field: str = "trip_status") -> list[dict]:
    """Build a change feed from (trip ID, action, old value, new value, hour) tuples.

    Sequence numbers increase by 10. Rows are returned in reverse order, and each appears twice.
    """
    rows = make_records(
        "change_seq trip_id trans_action old_row new_row changed_at",
        *(
            (
                10 * n,
                trip_id,
                action,
                old and {field: old},
                new and {field: new},
                at(hour),
            )
            for n, (trip_id, action, old, new, hour) in enumerate(changes, 1)
        ),
    )
    return rows[::-1] * 2


def test_late_changes_land_in_their_partition_and_others_are_pruned(
    spark, make_station, tmp_path
):
    changes = feed(*((1, "UPDATE", "a", "b", hour) for hour in (0, 24, -0.001, 23.999)))
    source = make_station(
        trip_changes=[row for row in changes if row["change_seq"] < 40]
    )
    late_path = f"{make_station('later', trip_changes=changes)}/trip_changes.parquet"
    first_dir = str(tmp_path / "first")
    second_dir = str(tmp_path / "second")
    audit_history_by_day(spark, source, first_dir)
    audit_history_by_day(spark, first_dir, second_dir, changes=late_path)
    new_partitions = (tmp_path / "second").rglob("audit_day=*")
    assert [partition.name for partition in new_partitions] == ["audit_day=2025-07-01"]

    # Deliberately corrupt another partition so that the read fails unless it is pruned.
    [other_partition_file] = tmp_path.rglob("audit_day=2025-07-02/*.parquet")
    other_partition_file.write_text("unreadable")
    day = "01/07/2025"
    report = audit_history_by_day(
        spark, first_dir, second_dir, start=day, end=day, changes=late_path
    )
    columns = (
        "audit_day updates trip_count status_changes bus_changes last_audit_id".split()
    )
    assert collect_sorted(report, *columns) == [(date(2025, 7, 1), 2, 1, 2, 0, 100003)]


def test_versions_continue_after_delete_and_follow_sequence_order(spark, make_station):
    changes = feed(
        (1, "INSERT", None, "a", 1),
        (1, "UPDATE", "a", "a", 0),
        (1, "DELETE", "a", None, 3),
        (1, "INSERT", None, "b", 4),
        (1, "update", "b", "c", 5),
        (2, "UPDATE", "a", None, 6),
        (2, "DELETE", None, None, 6),
    )
    versions = trip_versions(spark, make_station(trip_changes=changes))
    columns = "trip_id version_no change_seq trip_status valid_from valid_to is_current".split()
    assert collect_sorted(versions, *columns) == [
        (1, 1, 10, "a", at(1), at(0), False),
        (1, 2, 20, "a", at(0), at(3), False),
        (1, 3, 40, "b", at(4), None, True),
        (2, 1, 60, None, at(6), at(6), False),
    ]


def test_as_of_snapshot_uses_last_change_next_change_or_stored_row(spark, make_station):
    changes = feed(
        (1, "UPDATE", "a", "b", 0),
        (1, "UPDATE", "b", "c", -5),
        (1, "UPDATE", "c", "d", 1),
        (2, "DELETE", "a", None, 0),
        (3, "INSERT", None, "a", 1),
        (4, "UPDATE", "e", "f", 9),
        (4, "DELETE", "f", None, 1),
    )
    trips = [{"trip_id": n} for n in (1, 2, 3, 5)]
    snapshot = trips_as_of(spark, make_station(trips=trips, trip_changes=changes))
    assert collect_sorted(snapshot, "trip_id", "trip_status", "basis") == [
        (1, "c", "LAST_CHANGE"),
        (4, "e", "NEXT_CHANGE"),
        (5, "Scheduled", "STORED"),
    ]


def test_chain_break_reports_first_failed_check(spark, make_station):
    changes = feed(
        (1, "UPDATE", "a", "b", 9),
        (1, "INSERT", None, "b", 8),
        (1, "UPDATE", "B", "c", 7),
        (1, "DELETE", "c", None, 6),
        (1, "UPDATE", "x", None, 5),
        (1, "DELETE", None, None, 5),
        (1, "INSERT", None, "a", 5),
        (2, "DELETE", "a", None, 0),
    )
    assert collect_sorted(
        audit_chain_breaks(spark, make_station(trip_changes=changes))
    ) == [
        (20, 1, 10, "INSERT_OF_LIVE_TRIP"),
        (30, 1, 20, "IMAGE_MISMATCH"),
        (40, 1, 30, "CLOCK_BACKWARDS"),
        (50, 1, 40, "CHANGE_AFTER_DELETE"),
    ]


def test_status_duration_starts_at_previous_transition_or_insert(spark, make_station):
    changes = feed(
        (1, "INSERT", None, "a", 0),
        (1, "UPDATE", "a", "A", 1),
        (1, "UPDATE", "A", "b", 2),
        (1, "UPDATE", "b", "a", 1.5),
        (1, "UPDATE", "a", "b", 6.5),
        (2, "UPDATE", "a", "b", 50),
        (3, "UPDATE", None, "b", 0),
        (3, "UPDATE", "b", "c", 1),
    )
    assert collect_sorted(
        status_transition_stats(spark, make_station(trip_changes=changes))
    ) == [
        ("A", "B", 3, 2, 2, 3.5),
        ("B", "A", 1, 1, 1, -0.5),
        ("B", "C", 1, 1, 0, None),
    ]


def test_stranded_passengers_are_offered_next_trip_with_seats(spark, make_station):
    source = make_station(
        trips=make_records(
            "trip_id trip_status trip_date_time available_seats end_terminal",
            *[
                (1, "cancelled", at(0)),
                (2, "CANCELLED", at(5)),
                (3, "Scheduled", at(0)),
            ],
            *[
                (4, "Scheduled", at(1), 0),
                (5, "Planning", at(2)),
                (6, "Scheduled", at(3), 1, "X"),
            ],
            *[(8, "Scheduled", at(5)), (7, "scheduled", at(5))],
        ),
        tickets=make_records(
            "ticket_id trip_id price", (1, 1, 30), (2, 2, 40), (3, 3, 50)
        ),
        booking_details=make_records(
            "booking_id ticket_id extension_id refund_id",
            *[(1, 1, 9), (2, 1, None, 1), (3, 2), (4, 3)],
        ),
    )
    assert collect_sorted(stranded_passengers(spark, source)) == [
        (1, 1, 1, 30, True, 7, at(5)),
        (3, 2, 2, 40, False, None, None),
    ]


def test_retimed_passengers_uses_departure_as_of_booking_time(spark, make_station):
    changes = feed(
        (1, "INSERT", None, at(99), 1),
        (1, "UPDATE", None, at(100), 5),
        (1, "UPDATE", None, at(90), 3),
        (1, "UPDATE", None, at(100.5), 3),
        (1, "UPDATE", None, None, 4),
        field="trip_date_time",
    )
    source = make_station(
        trips=[{"trip_date_time": at(100)}],
        tickets=[{}],
        bookings=[
            {"booking_id": hour, "booking_date_time": at(hour)} for hour in (0, 1, 4, 5)
        ],
        booking_details=[{"booking_id": n} for n in range(6)],
        trip_changes=changes,
    )
    assert collect_sorted(retimed_passengers(spark, source)) == [
        (1, 1, 1, at(99), at(100), 60),
        (4, 1, 1, at(100.5), at(100), -30),
    ]
