"""Jobs that apply the change feed to the trips table.

Each job reads ``changes``, by default the source's ``trip_changes`` feed. Its output records which
changes were applied, so it can be the source for the next batch, which may replay earlier changes.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coachyard.defaults import EXPORT_TIME, RUN_TIME, RUN_USER
from coachyard.functions.times import DatetimeLike, moment
from coachyard.operators.audit import append_audit, with_audit_metadata
from coachyard.operators.changes import deciding_changes, diff_snapshots, merged_trips
from coachyard.operators.edits import EditResult, delete_rows, update_rows
from coachyard.schema.tables import DRIVER_LISTS, TRIPS
from coachyard.sources.releases import JobOutput, Release
from coachyard.sources.staged import get_valid_rows
from coachyard.sources.station import Station, load_table

APPLIED_CHANGES_TABLE = "applied_changes"
MERGED_CHANGES_TABLE = "merged_changes"


def update_trips(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    changes: str | None = None,
    since: DatetimeLike = EXPORT_TIME,
    run_time: DatetimeLike = RUN_TIME,
    user: str = RUN_USER,
) -> DataFrame:
    """Apply the updates made since the export: set departure and bus, and adjust available seats.

    Updates are atomic per trip: they are applied only if their combined result is valid.
    """
    station = Station.open(spark, source)
    feed = station.feed("trip_changes", changes)

    def write(release: Release) -> None:
        updates = _get_pending_changes(station, feed.rows, "UPDATE")
        updates = updates.filter(F.col("changed_at") >= moment(since))
        seat_delta_sql = "bigint(new_row.available_seats) - old_row.available_seats"
        edits = (
            updates.selectExpr(
                "trip_id",
                "change_seq",
                "struct(new_row.trip_date_time, new_row.bus_id) AS assigned",
                f"zeroifnull({seat_delta_sql}) AS seat_change",
            )
            .groupBy("trip_id")
            .agg(
                F.count("*").alias("edit_count"),
                F.max_by("assigned", "change_seq").alias("assigned"),
                F.sum("seat_change").alias("available_seats"),
            )
            .select("trip_id", "edit_count", "assigned.*", "available_seats")
        )
        result = update_rows(
            station,
            TRIPS,
            edits,
            assign=["trip_date_time", "bus_id"],
            increment=["available_seats"],
        )
        _write_edit(release, result, updates, run_time, user)

    parameters = dict(feed=feed.version, since=since, run_time=run_time, user=user)
    job_output = JobOutput(station, output, "update_trips", **parameters)
    verdicts = job_output.publish(write).written("edit_verdicts")
    return verdicts.select(
        "trip_id",
        "outcome",
        "edit_count",
        "new_row.trip_date_time",
        "new_row.bus_id",
        "new_row.available_seats",
    )


def delete_trips(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    changes: str | None = None,
    run_time: DatetimeLike = RUN_TIME,
    user: str = RUN_USER,
) -> DataFrame:
    """Apply the feed's deletes, except for trips still referenced by tickets or shifts."""
    station = Station.open(spark, source)
    feed = station.feed("trip_changes", changes)

    def write(release: Release) -> None:
        staged_shifts = get_valid_rows(station["staged_rows"], DRIVER_LISTS, run_time)
        shifts = staged_shifts.distinct().drop("row_id")
        if DRIVER_LISTS.name in station:
            existing_shifts = station[DRIVER_LISTS.name]
            shifts = existing_shifts.union(
                shifts.join(existing_shifts, DRIVER_LISTS.key, "left_anti")
            )
        deletes = _get_pending_changes(station, feed.rows, "DELETE")
        result = delete_rows(station.with_tables(driver_lists=shifts), TRIPS, deletes)
        _write_edit(release, result, deletes, run_time, user)

    job_output = JobOutput(
        station, output, "delete_trips", feed=feed.version, run_time=run_time, user=user
    )
    verdicts = job_output.publish(write).written("edit_verdicts")
    return verdicts.selectExpr(
        "trip_id",
        "outcome",
        "tickets_trip_id AS ticket_count",
        "driver_lists_trip_id AS shift_count",
    )


def merge_trip_changes(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    changes: str | None = None,
) -> DataFrame:
    """Merge the change feed into a copy of the trips table, applying the latest change per trip."""
    station = Station.open(spark, source)
    feed = station.feed("trip_changes", changes)

    def write(release: Release) -> None:
        latest_changes = deciding_changes(feed.rows)
        if MERGED_CHANGES_TABLE in station:
            changes_with_last_seq = latest_changes.join(
                _get_last_merged_seq(station), "trip_id", "left"
            )
            latest_changes = changes_with_last_seq.filter(
                "(change_seq <= last_change_seq) IS NOT TRUE"
            )
        trips = merged_trips(station["trips"], latest_changes).drop("last_change_seq")
        release.concurrently(
            lambda: release.replace("trips", trips),
            lambda: release.append(
                MERGED_CHANGES_TABLE, latest_changes.select("trip_id", "change_seq")
            ),
        )

    published = JobOutput(
        station, output, "merge_trip_changes", feed=feed.version
    ).publish(write)
    return published["trips"].join(_get_last_merged_seq(published), "trip_id", "left")


def diff_trips(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    later: str | None = None,
    audit: bool = False,
    run_time: DatetimeLike = RUN_TIME,
    user: str = RUN_USER,
) -> DataFrame:
    """Derive the inserts, updates and deletes between two snapshots of the trips table.

    ``later`` is the directory of the second snapshot, by default the source with its change feed
    applied. Changes are written to ``trip_diffs`` with full row images, and are also appended to
    the audit table if ``audit`` is set.
    """
    station = Station.open(spark, source)

    def write(release: Release) -> None:
        later_trips = (
            _merge_latest_changes(station)
            if later is None
            else load_table(spark, later, "trips")
        )
        diffs = release.replace(
            "trip_diffs", diff_snapshots(station["trips"], later_trips, TRIPS)
        )
        if audit:
            append_audit(release, with_audit_metadata(diffs, run_time, user), "trip_id")

    parameters = dict(later=later, audit=audit, run_time=run_time, user=user)
    published = JobOutput(station, output, "diff_trips", **parameters).publish(write)
    return published.written("trip_diffs").selectExpr(
        "trip_id",
        "trans_action",
        "changed_columns",
        "old_row.trip_status AS old_status",
        "new_row.trip_status AS new_status",
    )


def _merge_latest_changes(station: Station) -> DataFrame:
    return merged_trips(station["trips"], deciding_changes(station["trip_changes"]))


def _get_last_merged_seq(station: Station) -> DataFrame:
    return (
        station[MERGED_CHANGES_TABLE]
        .groupBy("trip_id")
        .agg(F.max("change_seq").alias("last_change_seq"))
    )


def _get_pending_changes(
    station: Station, changes: DataFrame, action: str
) -> DataFrame:
    """Return the deduplicated changes for ``action`` that no earlier job has applied or rejected."""
    changes = changes.filter(F.col("trans_action") == action).distinct()
    if APPLIED_CHANGES_TABLE in station:
        changes = changes.join(
            station[APPLIED_CHANGES_TABLE], "change_seq", "left_anti"
        )
    return changes


def _write_edit(
    release: Release,
    result: EditResult,
    processed_changes: DataFrame,
    run_time: DatetimeLike,
    user: str,
) -> None:
    release.concurrently(
        lambda: release.append(
            APPLIED_CHANGES_TABLE, processed_changes.select("change_seq")
        ),
        lambda: release.replace("trips", result.table),
        lambda: release.replace("edit_verdicts", result.verdicts),
        lambda: release.replace("rejected_keys", result.rejects),
        lambda: append_audit(
            release, with_audit_metadata(result.changes, run_time, user), "trip_id"
        ),
    )
