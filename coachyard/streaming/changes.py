"""Stream the change data capture (CDC) feed, whose events may be late, out of order or duplicated."""

from pyspark.sql import DataFrame, SparkSession

from coachyard.operators.audit import AUDITED_CHANGES, append_audit
from coachyard.operators.changes import (
    deciding_changes,
    merged_trips,
    filter_valid_changes,
)
from coachyard.sources.releases import JobOutput, Release
from coachyard.sources.scratch import materialize
from coachyard.sources.station import Station
from coachyard.streaming.runner import TriggerConfig, run_stream
from coachyard.streaming.state import get_latest_state, deduplicate_batch, upsert_state

LATEST_CHANGES_TABLE = "deciding_changes"


def stream_trip_audit(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig()
) -> DataFrame:
    """Append incoming changes to ``trips_audit``, assigning gapless IDs in arrival order."""
    station = Station.open(spark, source)
    changes_df = filter_valid_changes(pace.read(station, "trip_changes"))

    def write_batch(batch_df: DataFrame, release: Release) -> None:
        new_changes_df = deduplicate_batch(
            release, batch_df.distinct(), "change_seq", AUDITED_CHANGES
        )
        append_audit(
            release, new_changes_df, order_by="change_seq", carry=["change_seq"]
        )

    job_output = JobOutput(station, output, "stream_trip_audit")
    return run_stream(changes_df, job_output, write_batch, pace).written("trips_audit")


def stream_trip_upserts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig()
) -> DataFrame:
    """Merge incoming changes into the output's ``trips`` table, keeping it current after every batch.

    The stream state holds each trip's latest change, including deletes, so a late, older event can't
    overwrite or restore a row. Each batch rewrites only the files that contain affected trips.
    """
    station = Station.open(spark, source)

    def write_batch(batch_df: DataFrame, release: Release) -> None:
        changes_df = materialize(batch_df, session=spark)

        def merge_changes(trips_df: DataFrame) -> DataFrame:
            # Sorting limits the file count and keeps inactive trips out of frequently rewritten files.
            return (
                merged_trips(trips_df, changes_df)
                .drop("last_change_seq")
                .orderBy("trip_id")
            )

        release.concurrently(
            lambda: release.amend(
                "trips", changes_df.select("trip_id"), merge_changes, may_insert=True
            ),
            lambda: upsert_state(
                release, LATEST_CHANGES_TABLE, changes_df, ["trip_id"]
            ),
        )

    stream_df = deciding_changes(pace.read(station, "trip_changes"))
    job_output = JobOutput(station, output, "stream_trip_upserts")
    published = run_stream(stream_df, job_output, write_batch, pace, mode="update")
    latest_changes_df = get_latest_state(published, LATEST_CHANGES_TABLE, ["trip_id"])
    latest_changes_df = latest_changes_df.selectExpr(
        "trip_id", "change_seq AS last_change_seq"
    )
    return published["trips"].join(latest_changes_df, "trip_id", "left")
