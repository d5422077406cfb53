"""Test atomic publishing, idempotent reruns and scratch space cleanup."""

from functools import partial
from pathlib import Path
from shutil import copytree
from threading import Barrier
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from coachyard import Station
from coachyard.catalog import load_sql
from coachyard.plans.lifecycle.requests import cancel_trips, issue_tickets
from coachyard.plans.loading.retention import write_station_snapshot
from coachyard.schema.tables import STORED_TABLES
from coachyard.sources import releases
from coachyard.sources.parallel import concurrently
from coachyard.sources.releases import JobOutput, Release
from coachyard.sources.scratch import (
    materialize,
    materialized,
    scratch_scope,
    get_checkpoint_folder,
    replace_materialized,
)
from tests.support import (
    assert_same_rows,
    make_records,
    run_sql,
    to_arrow,
    collect_sorted,
)


def read_folder_contents(folder: str) -> dict[Path, bytes]:
    return {
        path: path.read_bytes() for path in Path(folder).rglob("*") if path.is_file()
    }


def test_failed_commit_publishes_nothing_and_rerun_is_idempotent(
    spark, awkward, output
):
    def fail_commit(*_):
        raise OSError("stopped for the test")

    source_contents = read_folder_contents(awkward)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Release, "commit", fail_commit)
        cancel_trips(spark, awkward, output)
    with pytest.raises(FileNotFoundError):
        Station.open(spark, output)

    cancel_trips(spark, awkward, output)
    refunds_df = Station.open(spark, output).written("issued_refunds")
    assert_same_rows(refunds_df, run_sql(awkward, load_sql("cancellation_refunds")))

    published_contents = read_folder_contents(output)
    cancel_trips(spark, awkward, output)
    assert read_folder_contents(output) == published_contents
    assert read_folder_contents(awkward) == source_contents


def test_failed_write_publishes_no_tables(spark, awkward, output):
    def write_tables(release: Release) -> None:
        release.concurrently(
            lambda: release.replace("good", spark.range(3)),
            lambda: release.replace("bad", release.station["no_such_table"]),
        )

    with pytest.raises(KeyError):
        JobOutput(Station.open(spark, awkward), output, "test").publish(write_tables)
    assert Station.published_in(spark, output) is None


def test_rejects_output_folder_used_by_another_job_or_as_source(spark, awkward, output):
    JobOutput(Station.open(spark, awkward), output, "test").publish_table(
        "numbers", spark.range(3)
    )
    with pytest.raises(FileExistsError):
        issue_tickets(spark, awkward, output)
    with pytest.raises(ValueError):
        issue_tickets(spark, awkward, awkward)


def test_rejects_stale_output_when_feed_has_new_records(spark, make_station, output):
    issue_tickets(spark, make_station(), output)
    with pytest.raises(FileExistsError):
        issue_tickets(
            spark, make_station(trip_requests=[{"request_kind": "TICKETS"}]), output
        )


def test_cancellation_rewrites_only_affected_files(spark, tmp_path):
    source = tmp_path / "an export"
    for n in range(4):
        row = {"trip_id": n, "ticket_id": n}
        for name in ("trips", "tickets", "booking_details"):
            (source / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
            pq.write_table(
                to_arrow(name, [row]), source / f"{name}.parquet" / f"part {n}.parquet"
            )
    for name in ("buses", "bookings", "payments"):
        pq.write_table(to_arrow(name, [{}]), source / f"{name}.parquet")

    def cancel_trip(input_dir: Path, request_id: int, trip_id: int) -> Path:
        requests = make_records(
            "request_id trip_id request_kind", (request_id, trip_id, "CANCEL")
        )
        batch_path = tmp_path / f"{request_id}.parquet"
        output_dir = tmp_path / f"after {request_id}"
        pq.write_table(to_arrow("trip_requests", requests), batch_path)
        cancel_trips(spark, str(input_dir), str(output_dir), requests=str(batch_path))
        return output_dir

    first_output = cancel_trip(source, 1, trip_id=1)
    second_output = cancel_trip(first_output, 2, trip_id=3)
    final_station = Station.open(spark, cancel_trip(second_output, 3, trip_id=1))
    for name, key in (("trips", "trip_id"), ("booking_details", "ticket_id")):
        assert collect_sorted(Station.open(spark, first_output).written(name), key) == [
            (1,)
        ]
        assert collect_sorted(
            Station.open(spark, second_output).written(name), key
        ) == [(3,)]
        assert final_station.files[name].own == []
    assert collect_sorted(
        final_station["booking_details"], "ticket_id", "status", "refund_id"
    ) == [
        (0, "Booked", None),
        (1, "Refunded", 10555),
        (2, "Booked", None),
        (3, "Refunded", 10556),
    ]


def test_repeated_appends_are_compacted_without_data_loss(
    spark, make_station, output, monkeypatch
):
    def append_ticket(release: Release) -> None:
        first_id = release.station.next_id("tickets")
        ticket_df = spark.createDataFrame(
            to_arrow("tickets", [{"ticket_id": first_id}])
        )
        release.append("tickets", ticket_df, first_id)

    monkeypatch.setattr(releases, "PARTS_PER_MERGE", 3)
    source = Station.open(spark, make_station(tickets=[{"ticket_id": 20_000}]))
    versions = [
        JobOutput(source, output, "test").publish_next(append_ticket) for _ in range(10)
    ]

    parts_by_version = [station.files["tickets"].own for station in versions]
    assert [len(parts) for parts in parts_by_version] == [1, 2, 3, 2, 3, 4, 3, 4, 5, 2]
    assert len({parts[0] for parts in parts_by_version[3:9]}) == 1
    assert versions[-1].files["tickets"].inherited == source.paths("tickets")
    assert collect_sorted(versions[-1]["tickets"], "ticket_id") == list(
        zip(range(20_000, 20_011))
    )
    assert collect_sorted(versions[2]["tickets"], "ticket_id") == list(
        zip(range(20_000, 20_004))
    )


def test_iterative_materialization_keeps_only_final_result(spark, configure, tmp_path):
    @materialized
    def double_ids_twice():
        df = materialize(spark.range(2))
        for _ in range(2):
            df = replace_materialized(df, df.selectExpr("2 * id AS id"))
            assert len(list(tmp_path.glob("coachyard/scratch/*"))) == 1
        return df

    configure("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    spark.conf.set("spark.checkpoint.dir", str(tmp_path))
    try:
        assert collect_sorted(double_ids_twice()) == [(0,), (4,)]
    finally:
        spark.conf.unset("spark.checkpoint.dir")
    assert len(list(tmp_path.glob("coachyard/scratch/*"))) == 1


def test_snapshot_preserves_data_and_is_relocatable(spark, awkward, output, tmp_path):
    write_station_snapshot(spark, awkward, output)
    snapshot_copy = Station.open(spark, copytree(output, tmp_path / "a copy"))
    for table in STORED_TABLES:
        assert all("a copy" in path for path in snapshot_copy.paths(table.name))
        assert_same_rows(
            snapshot_copy[table.name], run_sql(awkward, f"FROM {table.name}")
        )


def test_scratch_scope_deletes_only_its_own_tables(spark):
    def exists_on_disk(df) -> bool:
        return Path(urlparse(df.inputFiles()[0]).path).exists()

    unscoped_df = materialize(spark.range(2))
    with scratch_scope():
        (scoped_df,) = concurrently(spark, lambda: materialize(spark.range(2)))
        assert exists_on_disk(scoped_df)
    assert not exists_on_disk(scoped_df)
    assert collect_sorted(unscoped_df) == [(0,), (1,)]


def test_concurrent_steps_inherit_isolated_local_properties(spark):
    sc = spark.sparkContext
    barrier = Barrier(2, timeout=30)

    def run_step(name: str) -> tuple[str, str]:
        sc.setLocalProperty("test.step", name)
        barrier.wait()
        return sc.getLocalProperty("test.caller"), sc.getLocalProperty("test.step")

    sc.setLocalProperty("test.caller", "main")
    results = concurrently(spark, partial(run_step, "a"), partial(run_step, "b"))
    assert results == [("main", "a"), ("main", "b")]


def test_cluster_requires_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda self, key, default: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(spark)
