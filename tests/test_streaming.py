"""Test that streaming jobs match batch results across micro-batches, failures and restarts."""

import os
import time
from itertools import count
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from coachyard import Station
from coachyard.catalog import jobs, load_sql
from coachyard.sources import releases
from coachyard.sources.releases import Release
from coachyard.streaming import state
from coachyard.streaming.runner import TriggerConfig
from tests.support import (
    ARROW_SCHEMAS,
    assert_same_rows,
    make_records,
    run_sql,
    to_arrow,
    collect_sorted,
    write_station,
)

# Job name -> (streaming source tables, surrogate key that depends on arrival order, if any).
STREAMS = {
    "stream_trip_audit": (["trip_changes"], "trips_audit_id"),
    "stream_trip_upserts": (["trip_changes"], None),
    "stream_status_verdicts": (["trip_requests"], None),
    "stream_ticket_issuance": (["trip_requests"], None),
    "stream_cancellation_refunds": (["trip_requests"], "refund_id"),
    "stream_staged_intake": (["staged_rows"], None),
    "stream_trip_load": (["booking_details"], None),
    "stream_daily_takings": (["payments", "refunds"], None),
    "stream_paid_bookings": (["bookings", "payments"], None),
}
ORDERED_STREAMS = {"stream_status_verdicts", "stream_ticket_issuance"}
NUM_FILES = 3


class FileStreamSimulator:
    """Simulate file sources by adding Parquet files to initially empty table directories."""

    def __init__(self, source_dir: Path, tables: dict, job: str) -> None:
        self.folder, self.files = source_dir, {}
        source_dir.mkdir()
        for name in ARROW_SCHEMAS:
            if name in STREAMS[job][0]:
                (source_dir / f"{name}.parquet").mkdir()
                self.files[name] = self._cut(tables[name], job in ORDERED_STREAMS)
            else:
                pq.write_table(
                    to_arrow(name, tables[name]), source_dir / f"{name}.parquet"
                )

    @staticmethod
    def _cut(rows: list[dict], ordered: bool) -> list[list[dict]]:
        rows = Random(0).sample(rows, len(rows))
        if ordered:
            rows.sort(key=lambda row: row["request_id"])
        chunk_size = len(rows) // NUM_FILES + 1
        chunks = [rows[n * chunk_size : (n + 1) * chunk_size] for n in range(NUM_FILES)]
        if ordered:
            # Add duplicates from all earlier files to each file, then reverse its row order.
            return [
                (rows[: n * chunk_size : 3] + chunk)[::-1]
                for n, chunk in enumerate(chunks)
            ]
        return chunks

    def deliver(self, *file_indices: int) -> None:
        for name, files in self.files.items():
            for file_index in file_indices:
                path = self.folder / f"{name}.parquet" / f"{file_index}.parquet"
                pq.write_table(to_arrow(name, files[file_index]), path)
                os.utime(path, (time.time() + file_index,) * 2)


@pytest.mark.parametrize("name", STREAMS)
def test_recovers_from_commit_failures(
    spark, awkward_rows, awkward, tmp_path, monkeypatch, name
):
    simulator = FileStreamSimulator(tmp_path / "source", awkward_rows, name)
    original_commit = Release.commit
    attempts = count(1)

    def flaky_commit(release, made_by):
        """Fail the second micro-batch just before its commit, then just after it on retry."""
        attempt = next(attempts)
        published = None if attempt == 2 else original_commit(release, made_by)
        if attempt in (2, 3):
            raise OSError("stopped for the test")
        return published

    def run_job():
        return jobs()[name](
            spark,
            str(simulator.folder),
            str(tmp_path / "output"),
            pace=TriggerConfig(1),
        )

    monkeypatch.setattr(Release, "commit", flaky_commit)
    monkeypatch.setattr(
        state, "PARTS_BEFORE_COMPACTION", 3 if name in ORDERED_STREAMS else 2
    )
    monkeypatch.setattr(releases, "PARTS_PER_MERGE", 2)
    simulator.deliver(0)
    initial = run_job().toArrow()
    simulator.deliver(1, 2)
    for _ in range(2):
        with pytest.raises(StreamingQueryException, match="stopped for the test"):
            run_job()
    final = run_job().toArrow()
    expected = run_sql(awkward, load_sql(name))

    assert Station.open(spark, tmp_path / "output").release_number == NUM_FILES
    if surrogate_key := STREAMS[name][1]:
        assert collect_sorted(final, surrogate_key) == collect_sorted(
            expected, surrogate_key
        )
        assert set(collect_sorted(initial)) < set(collect_sorted(final))
        final = final.drop_columns(surrogate_key)
        expected = expected.drop_columns(surrogate_key)
    assert_same_rows(final, expected)


@pytest.mark.parametrize("name", STREAMS)
def test_stream_starts_with_empty_source(spark, awkward_rows, awkward, tmp_path, name):
    simulator = FileStreamSimulator(tmp_path / "source", awkward_rows, name)
    paths = str(simulator.folder), str(tmp_path / "output")
    static_tables = {
        table: rows
        for table, rows in awkward_rows.items()
        if table not in simulator.files
    }
    static_only_source = write_station(tmp_path / "silent", **static_tables)
    assert_same_rows(
        jobs()[name](spark, *paths), run_sql(static_only_source, load_sql(name))
    )
    simulator.deliver(*range(NUM_FILES))
    surrogate_keys = [column for column in STREAMS[name][1:] if column]
    assert_same_rows(
        jobs()[name](spark, *paths, pace=TriggerConfig(2)).drop(*surrogate_keys),
        run_sql(awkward, load_sql(name)).drop_columns(surrogate_keys),
    )


@pytest.mark.parametrize("name", sorted(ORDERED_STREAMS))
@pytest.mark.parametrize(
    "pace, batches",
    [(TriggerConfig(1), 3), (TriggerConfig(2), 2), (TriggerConfig(), 1)],
)
def test_out_of_order_requests_match_batch_result_after_restart_for_any_trigger(
    spark, awkward_rows, awkward, tmp_path, monkeypatch, name, pace, batches
):
    def commit_then_fail(release, made_by):
        monkeypatch.undo()
        release.commit(made_by)
        raise OSError("stopped for the test")

    simulator = FileStreamSimulator(
        tmp_path / "source", awkward_rows, "stream_cancellation_refunds"
    )
    simulator.deliver(*range(NUM_FILES))
    paths = str(simulator.folder), str(tmp_path / "output")
    monkeypatch.setattr(Release, "commit", commit_then_fail)
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        jobs()[name](spark, *paths, pace=pace)
    assert_same_rows(
        jobs()[name](spark, *paths, pace=pace), run_sql(awkward, load_sql(name))
    )
    assert Station.open(spark, paths[1]).release_number == batches


def test_reports_late_arriving_requests(spark, tmp_path, output):
    tables = dict.fromkeys(ARROW_SCHEMAS, [])
    tables["trips"] = make_records(
        "trip_id trip_status", (1, "Planning"), (2, "Planning")
    )
    tables["buses"] = [{"bus_capacity": 10}]
    simulator = FileStreamSimulator(
        tmp_path / "source", tables, "stream_ticket_issuance"
    )
    columns = "request_id trip_id quantity price request_kind"
    simulator.files["trip_requests"] = [
        make_records(columns, *((*request, 20, "TICKETS") for request in file_rows))
        for file_rows in ([(9, 1, 7)], [(3, 1, 5), (4, 2, 5)], [(5, 1, 2), (9, 1, 7)])
    ]
    for file_index in range(NUM_FILES):
        simulator.deliver(file_index)
        jobs()["stream_ticket_issuance"](spark, str(simulator.folder), output)
    output_station = Station.open(spark, output)
    assert collect_sorted(output_station["late_requests"]) == [(3, 1, 9), (5, 1, 9)]
    verdicts = collect_sorted(output_station["live_verdicts"], "request_id", "reason")
    assert verdicts == [(3, "OVER_CAPACITY"), (4, None), (5, None), (9, None)]


def test_published_trips_are_up_to_date_after_each_batch(
    spark, awkward_rows, tmp_path, output
):
    simulator = FileStreamSimulator(
        tmp_path / "source", awkward_rows, "stream_trip_upserts"
    )
    for file_index in range(NUM_FILES):
        simulator.deliver(file_index)
        jobs()["stream_trip_upserts"](spark, str(simulator.folder), output)
        expected = run_sql(simulator.folder, load_sql("merge_trip_changes"))
        trips_df = Station.open(spark, output)["trips"]
        assert_same_rows(trips_df, expected.drop_columns("last_change_seq"))
        passenger_counts_df = jobs()["trip_passenger_counts"](spark, output)
        assert collect_sorted(passenger_counts_df, "trip_id") == collect_sorted(
            expected, "trip_id"
        )
