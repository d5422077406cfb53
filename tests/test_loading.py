"""Tests for casting and loading raw rows, and for the output tables of the edit jobs."""

from collections import Counter
from datetime import datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from coachyard import Station
from coachyard.plans.history.changes import audit_trip_changes
from coachyard.plans.lifecycle.requests import cancel_trips
from coachyard.plans.lifecycle.steps import accrue_bus_distance
from coachyard.plans.loading.intake import (
    insert_trips,
    load_station_tables,
    read_staged_members,
    upsert_tickets,
)
from coachyard.plans.loading.retention import ARCHIVED_TABLES, archive_old_trips
from coachyard.plans.loading.trip_edits import (
    delete_trips,
    diff_trips,
    merge_trip_changes,
    update_trips,
)
from coachyard.plans.quality.keys import check_foreign_keys
from coachyard.plans.quality.stored import check_stored_tables
from coachyard.plans.quality.values import check_driver_shifts, check_value_ranges
from coachyard.schema.tables import DECLARED_TABLES, TABLES
from coachyard.streaming.changes import stream_trip_audit
from tests.support import (
    assert_same_rows,
    make_records,
    staged,
    to_arrow,
    collect_sorted,
)


def test_data_model_is_complete():
    fields = [field for table in DECLARED_TABLES for field in table.fields]
    assert len(DECLARED_TABLES) == 22
    assert sum(field.parent in TABLES for field in fields) == 26
    assert sum(field.non_negative for field in fields) == 10
    assert sum(not field.required for field in fields) == 4
    assert sum(table.check is not None for table in DECLARED_TABLES) == 3
    assert sum(len(table.key) > 1 for table in DECLARED_TABLES) == 5


def test_raw_values_are_parsed_or_flagged_invalid(spark, make_station):
    # The malformed values are synthetic test data.
    cases = [
        ("member_id", "007", 7),
        ("member_id", "-9223372036854775808", -(2**63)),
        ("member_id", "9223372036854775808", "OUT_OF_RANGE"),
        ("member_id", "7\n", "BAD_FORMAT"),
        ("member_id", "7.0", "BAD_FORMAT"),
        ("registration_fees", "-0.005", Decimal("-0.01")),
        ("registration_fees", "999.994" + "9" * 100, Decimal("999.99")),
        ("registration_fees", "999.995", "OUT_OF_RANGE"),
        ("registration_fees", "1e2", "BAD_FORMAT"),
        ("member_dob", "07/03/2025 18:05:00", datetime(2025, 3, 7, 18, 5)),
        ("member_dob", "29/02/2025", "BAD_FORMAT"),
        ("member_dob", "7/3/2025", "BAD_FORMAT"),
        ("member_ic", "\U0001f68c" * 20, "\U0001f68c" * 20),
        ("member_ic", "x" * 20 + " ", "TOO_LONG"),
        ("member_ic", '}"\\' * 3000, "TOO_LONG"),
    ]
    rows = [
        staged(n, "members", **{column: text})
        for n, (column, text, _) in enumerate(cases)
    ]
    source = make_station(staged_rows=rows)
    errors = dict(
        collect_sorted(check_value_ranges(spark, source), "row_id", "problem")
    )
    members = {row.row_id: row for row in read_staged_members(spark, source).collect()}
    for n, (column, _, expected) in enumerate(cases):
        assert errors.get(n, members[n][column]) == expected
        assert (
            (members[n][column] is None)
            == (n in errors)
            == bool(members[n].misfit_columns)
        )


def test_defaults_apply_only_to_omitted_columns(spark, make_station):
    rows = [
        staged(1, "members"),
        staged(2, "members", registration_fees=None, joined_date=""),
    ]
    source = make_station(staged_rows=rows)
    members = read_staged_members(spark, source, run_time="05/06/2027 13:00:00")
    assert collect_sorted(
        members, "row_id", "registration_fees", "joined_date", "defaulted_columns"
    ) == [
        (1, 10, datetime(2027, 6, 5), 3),
        (2, None, None, 1),
    ]


def test_twelve_hour_shift_limit_is_inclusive(spark, make_station):
    end_times = ["10/03/2025 12:00:00", "10/03/2025 12:00:01", "01/03/2025"]
    shifts = [
        staged(n, "driver_lists", end_time=end) for n, end in enumerate(end_times)
    ]
    source = make_station(staged_rows=shifts)
    assert collect_sorted(check_driver_shifts(spark, source)) == [(1, 1, 1, 43201)]


def test_stored_table_check_detects_each_violation_type(spark, make_station):
    buses = [
        {"bus_id": 1},
        {"bus_id": 1},
        {"bus_id": 2, "bus_plate": "", "joined_date": None},
        {"bus_id": 3, "bus_plate": "x" * 21, "bus_capacity": -1000},
        {"bus_id": 4, "company_id": 9},
    ]
    extension = {"extend_to": datetime(2020, 1, 1)}
    source = make_station(companies=[{}], buses=buses, ticket_extensions=[extension])
    assert collect_sorted(check_stored_tables(spark, source), "row_key", "rule") == [
        ("1", "CHECK_FAILED"),
        ("1", "DUPLICATE_KEY"),
        ("2", "NULL_VALUE bus_plate"),
        ("2", "NULL_VALUE joined_date"),
        ("3", "MISFIT bus_capacity"),
        ("3", "MISFIT bus_plate"),
        ("3", "NEGATIVE bus_capacity"),
        ("4", "NO_PARENT company_id"),
    ]


def test_append_succeeds_after_balance_type_widening(spark, make_station, tmp_path):
    new_bus = staged(1, "buses", bus_id=2, travelled_distance="7.5")
    source = make_station(companies=[{}], buses=[{}], staged_rows=[new_bus])
    accrued_dir = str(tmp_path / "accrued")
    loaded_dir = str(tmp_path / "loaded")
    accrue_bus_distance(spark, source, accrued_dir)
    load_station_tables(spark, accrued_dir, loaded_dir, copy_stored=False)
    buses = Station.open(spark, loaded_dir)["buses"]
    assert collect_sorted(buses, "bus_id", "travelled_distance") == [(1, 1), (2, 7.5)]


def test_rejections_cascade_and_loads_are_incremental(spark, make_station, tmp_path):
    def make_staff(staff_id: int, manager_id: int, **overrides) -> dict:
        return staged(
            staff_id, "staffs", staff_id=staff_id, manager_id=manager_id, **overrides
        )

    valid_rows = [
        make_staff(1, 2),
        make_staff(2, 1),
        make_staff(3, 3),
        staged(4, "shops"),
    ]
    orphans = [make_staff(n, n + 1) for n in range(10, 40)]
    orphans.append(staged(50, "rental_collections", staff_id=10))
    source = make_station(
        staged_rows=[*valid_rows, *orphans, make_staff(40, 40, staff_name="")]
    )
    first_dir = str(tmp_path / "first")
    second_dir = str(tmp_path / "second")
    assert dict(
        collect_sorted(
            load_station_tables(spark, source, first_dir), "row_id", "outcome"
        )
    ) == {
        **{row["row_id"]: "LOADED" for row in valid_rows},
        **{row["row_id"]: "NO_PARENT" for row in orphans},
        40: "NULL_VALUE",
    }

    make_station(staged_rows=[make_staff(3, 3), make_staff(60, 61), make_staff(61, 3)])
    outcomes = load_station_tables(spark, first_dir, second_dir, copy_stored=False)
    assert collect_sorted(outcomes, "row_id", "outcome") == [
        (3, "DUPLICATE_KEY"),
        (60, "LOADED"),
        (61, "LOADED"),
    ]
    after = Station.open(spark, second_dir)
    assert collect_sorted(after["staffs"], "staff_id") == [
        (1,),
        (2,),
        (3,),
        (60,),
        (61,),
    ]
    assert after.written("staffs").count() == 2


def test_every_staged_row_is_loaded_or_quarantined(
    spark, awkward, awkward_rows, output
):
    outcomes = collect_sorted(load_station_tables(spark, awkward, output))
    loaded_counts = Counter(
        table for _, table, outcome in outcomes if outcome == "LOADED"
    )
    after = Station.open(spark, output)
    for table in DECLARED_TABLES:
        df = after[table.name]
        assert df.dtypes == [
            (field.name, field.type.spark_type) for field in table.fields
        ]
        keys = collect_sorted(df, *table.key)
        assert len(set(keys)) == len(keys)
        assert (
            len(keys)
            == len(awkward_rows.get(table.name, [])) + loaded_counts[table.name]
        )
    violations = set(
        collect_sorted(
            check_stored_tables(spark, output).filter("rule != 'NO_PARENT member_id'")
        )
    )
    assert violations <= set(collect_sorted(check_stored_tables(spark, awkward)))
    payloads = {row["row_id"]: row["payload"] for row in awkward_rows["staged_rows"]}
    assert collect_sorted(after["quarantine"], "row_id", "payload", "outcome") == [
        (n, payloads[n], outcome) for n, _, outcome in outcomes if outcome != "LOADED"
    ]


def test_inserted_trips_are_audited_and_rejects_quarantined(
    spark, awkward, awkward_rows, output
):
    inserted = insert_trips(spark, awkward, output, user="planner").filter("inserted")
    after = Station.open(spark, output)
    columns = ("trip_id", "trip_status", "bus_id")
    assert collect_sorted(after["trips_audit"], *columns) == collect_sorted(
        inserted, *columns
    )
    audit_rows = collect_sorted(
        after["trips_audit"], "trans_action", "user_id", "new_bus_id"
    )
    assert set(audit_rows) == {("INSERT", "planner", None)}
    staged_ids = {
        row["row_id"]
        for row in awkward_rows["staged_rows"]
        if row["table_name"] == "trips"
    }
    assert after["quarantine"].count() == len(staged_ids) - inserted.count()
    assert insert_trips(spark, output).filter("inserted").isEmpty()


@pytest.mark.parametrize(
    "job, table", [(upsert_tickets, "tickets"), (merge_trip_changes, "trips")]
)
def test_merge_is_idempotent(spark, awkward, output, job, table):
    job(spark, awkward, output)
    rerun_df = job(spark, output).select(*TABLES[table].columns)
    assert_same_rows(rerun_df, Station.open(spark, output)[table])


@pytest.mark.parametrize(
    "job, outcome, action",
    [(update_trips, "UPDATED", "UPDATE"), (delete_trips, "DELETED", "DELETE")],
)
def test_only_accepted_edits_take_effect(
    spark, make_station, output, job, outcome, action
):
    old_row = {
        "trip_date_time": datetime(2026, 3, 1),
        "bus_id": 1,
        "available_seats": 1,
    }
    changes = [
        {
            "change_seq": trip_id,
            "trans_action": action,
            "trip_id": trip_id,
            "old_row": old_row,
            "new_row": {**old_row, "available_seats": seats},
            "changed_at": datetime(2026, 1, 15),
        }
        for trip_id, seats in [(1, 999), (2, 1000), (9, 5)]
    ]
    trips = [{"trip_id": n} for n in (1, 2, 3)]
    source = make_station(
        trips=trips, buses=[{}], tickets=[{"trip_id": 2}], trip_changes=changes
    )
    assert collect_sorted(job(spark, source, output), "trip_id", "outcome")[0] == (
        1,
        outcome,
    )
    after = Station.open(spark, output)
    assert collect_sorted(after["rejected_keys"], "trip_id") == [(2,), (9,)]
    assert collect_sorted(after["trips_audit"], "trip_id", "trans_action") == [
        (1, action)
    ]
    differences = diff_trips(spark, source, f"{output}-diff", later=output, audit=True)
    assert_same_rows(
        Station.open(spark, f"{output}-diff")["trips_audit"], after["trips_audit"]
    )
    assert collect_sorted(differences, "trip_id", "trans_action") == [(1, action)]


@pytest.mark.parametrize("job", [audit_trip_changes, stream_trip_audit])
def test_no_change_is_audited_twice(spark, awkward, output, job):
    audit_df = job(spark, awkward, output).drop("change_seq")
    assert_same_rows(Station.open(spark, output)["trips_audit"], audit_df)
    assert audit_trip_changes(spark, output).isEmpty()
    assert stream_trip_audit(spark, output).isEmpty()


def test_archiving_preserves_rows_and_referential_integrity(spark, awkward, output):
    archive_old_trips(spark, awkward, output, before="01/06/2025")
    before = Station.open(spark, awkward)
    after = Station.open(spark, output)
    for name in ARCHIVED_TABLES:
        assert_same_rows(after[name].union(after[f"archived_{name}"]), before[name])
    assert set(
        collect_sorted(check_foreign_keys(spark, output).filter("origin = 'stored'"))
    ) <= set(collect_sorted(check_foreign_keys(spark, awkward)))
    deletions = after["trips_audit"].filter("trans_action = 'DELETE'")
    assert (
        collect_sorted(deletions, "trip_id")
        == collect_sorted(after["archived_trips"], "trip_id")
        != []
    )


def test_late_arriving_changes_do_not_overwrite_newer_ones(
    spark, make_station, tmp_path, output
):
    columns = "change_seq trip_id trans_action new_row"
    first_batch = make_records(
        columns, (5, 1, "DELETE"), (6, 2, "UPDATE", {"bus_id": 6})
    )
    late_batch = make_records(
        columns, *((n, n, "UPDATE", {"bus_id": 0}) for n in (1, 2, 3))
    )
    pq.write_table(to_arrow("trip_changes", late_batch), tmp_path / "late.parquet")
    merge_trip_changes(
        spark, make_station(trips=[{}], trip_changes=first_batch), output
    )
    merged = merge_trip_changes(spark, output, changes=str(tmp_path / "late.parquet"))
    assert collect_sorted(merged, "trip_id", "bus_id", "last_change_seq") == [
        (2, 6, 6),
        (3, 0, 3),
    ]


def test_chained_jobs_preserve_data_integrity(spark, make_station, tmp_path):
    def make_seat_increase(change_seq: int, seats: int) -> dict:
        old_row = {
            "trip_date_time": datetime(2026, 3, 1),
            "bus_id": 1,
            "available_seats": 0,
        }
        row_images = {
            "old_row": old_row,
            "new_row": {**old_row, "available_seats": seats},
        }
        change = {
            "change_seq": change_seq,
            "trans_action": "UPDATE",
            "trip_id": 3,
            **row_images,
        }
        return {**change, "changed_at": datetime(2026, 2, 1)}

    source = make_station(
        **{name: [{}] for name in ("companies", "buses", "bookings", "payments")},
        trips=make_records(
            "trip_id trip_status trip_date_time", (1, "End", datetime(2023, 1, 1)), (2,)
        ),
        tickets=make_records("ticket_id trip_id", (1, 1), (2, 2)),
        booking_details=make_records("ticket_id refund_id", (1, 10555), (2, None)),
        refunds=[{"refund_id": 10555}],
        trip_requests=[{"request_kind": "CANCEL", "trip_id": 2}],
        trip_changes=[make_seat_increase(1, 10)],
    )
    rows = [
        staged(n, name) for n, name in enumerate(["members", "drivers", "driver_lists"])
    ]
    batch_path = str(tmp_path / "batch.parquet")
    next_day_path = str(tmp_path / "next_day.parquet")
    pq.write_table(
        to_arrow("staged_rows", [*rows, staged(9, "trips", trip_id=3)]), batch_path
    )
    pq.write_table(
        to_arrow("trip_changes", [make_seat_increase(1, 10), make_seat_increase(2, 5)]),
        next_day_path,
    )
    steps = [
        (load_station_tables, {"staged": batch_path}),
        (archive_old_trips, {}),
        (cancel_trips, {}),
        (update_trips, {}),
        (update_trips, {"changes": next_day_path}),
    ]
    for index, (job, options) in enumerate(steps):
        job(spark, source, source := str(tmp_path / f"step {index}"), **options)

    after = Station.open(spark, source)
    assert collect_sorted(check_stored_tables(spark, source)) == []
    assert collect_sorted(after["archived_driver_lists"], "trip_id") == [(1,)]
    assert collect_sorted(after["refunds"], "refund_id") == [(10556,)]
    assert collect_sorted(after["trips"], "trip_id", "available_seats") == [
        (2, 1),
        (3, 16),
    ]
    assert collect_sorted(
        after["trips_audit"], "trips_audit_id", "trip_id", "trans_action"
    ) == [
        (100000, 3, "INSERT"),
        (100001, 1, "DELETE"),
        (100002, 2, "UPDATE"),
        (100003, 3, "UPDATE"),
        (100004, 3, "UPDATE"),
    ]
