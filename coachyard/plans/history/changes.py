"""Audit records, versions, point-in-time snapshots and gap detection from the trip change feed.

Changes are ordered per trip by ``change_seq``, which is their commit order. ``changed_at`` may have
ties or go backwards, so it is never used for ordering.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coachyard.defaults import HISTORY_AS_OF_TIME, METRICS_START, PERIOD_END
from coachyard.functions.times import DatetimeLike, moment, seconds_between, to_datetime
from coachyard.operators.audit import AUDITED_CHANGES, append_audit
from coachyard.operators.changes import filter_valid_changes
from coachyard.operators.ordering import GroupOrder, nearest_non_null, running_sum
from coachyard.operators.quantiles import exact_median
from coachyard.sources.releases import JobOutput, Release
from coachyard.sources.scratch import materialize
from coachyard.sources.station import Station

AUDIT_BY_DAY_TABLE = "trips_audit_by_day"
COLUMNS_BY_CHANGE_TYPE = {
    "departure_changes": ["trip_date_time"],
    "route_changes": ["start_terminal", "end_terminal", "distance"],
    "seat_changes": ["available_seats"],
    "status_changes": ["trip_status"],
    "bus_changes": ["bus_id"],
}


def audit_trip_changes(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    changes: str | None = None,
) -> DataFrame:
    """Append one record to ``trips_audit`` for each change that has not been audited yet.

    ``changes`` is an incremental batch of the feed. It defaults to the source's own feed.
    """
    station = Station.open(spark, source)
    feed = station.feed("trip_changes", changes)
    job_output = JobOutput(station, output, "audit_trip_changes", feed=feed.version)
    return job_output.publish(
        lambda release: _append_audit_records(release, feed.rows)
    ).written("trips_audit")


def audit_history_by_day(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    start: DatetimeLike = METRICS_START,
    end: DatetimeLike = PERIOD_END,
    changes: str | None = None,
) -> DataFrame:
    """Report change counts per day and user, including the period's first and last days in full.

    New changes are audited, and the history is stored in ``trips_audit_by_day``, partitioned by
    ``audit_day``. A later batch of ``changes`` only appends files, even to past partitions. When
    rerun with the same output and a different period, the job reads only that period's partitions.
    """
    station = Station.open(spark, source)
    feed = station.feed("trip_changes", changes)

    def write(release: Release) -> None:
        _append_audit_records(release, feed.rows)
        new_records = release.station["trips_audit"].withColumn(
            "audit_day", F.to_date("trans_date")
        )
        if AUDIT_BY_DAY_TABLE in station:
            max_stored_id = (
                station[AUDIT_BY_DAY_TABLE].agg(F.max("trips_audit_id")).first()[0]
            )
            new_records = new_records.filter(
                F.col("trips_audit_id") > (max_stored_id or 0)
            )
        # A bulk job gives all its changes one timestamp, so rebalance to split skewed days across tasks.
        new_records = new_records.hint("rebalance", "audit_day")
        release.append(
            AUDIT_BY_DAY_TABLE,
            new_records,
            merge_by="audit_day",
            partition_by="audit_day",
        )

    agg_exprs = [
        f"count_if(trans_action = '{action}') AS {action.lower()}s"
        for action in ("INSERT", "UPDATE", "DELETE")
    ]
    agg_exprs.append("count(DISTINCT trip_id) AS trip_count")
    for change_type, columns in COLUMNS_BY_CHANGE_TYPE.items():
        is_unchanged = " AND ".join(f"{column} <=> new_{column}" for column in columns)
        agg_exprs.append(
            f"count_if(trans_action = 'UPDATE' AND NOT ({is_unchanged})) AS {change_type}"
        )
    agg_exprs += [
        "min(trips_audit_id) AS first_audit_id",
        "max(trips_audit_id) AS last_audit_id",
    ]

    job_output = JobOutput(station, output, "audit_history_by_day", feed=feed.version)
    in_period = F.col("audit_day").between(
        to_datetime(start).date(), to_datetime(end).date()
    )
    history = job_output.publish(write)[AUDIT_BY_DAY_TABLE].filter(in_period)
    return history.groupBy("audit_day", "user_id").agg(*map(F.expr, agg_exprs))


def trip_versions(spark: SparkSession, source: str) -> DataFrame:
    """Build an SCD Type 2 trip history, with each version valid until the trip's next change."""
    changes, order = _read_changes_with_order(
        spark, source, "trans_action", "new_row", "changed_at"
    )
    creates_version = F.expr("trans_action != 'DELETE'")
    changes = order.earlier(changes, opened=running_sum(creates_version.cast("int")))
    changes = order.later(changes, valid_to=nearest_non_null(F.col("changed_at")))
    return changes.filter(creates_version).selectExpr(
        "trip_id",
        "opened + 1 AS version_no",
        "change_seq",
        "new_row.*",
        "changed_at AS valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )


def trips_as_of(
    spark: SparkSession, source: str, *, at: DatetimeLike = HISTORY_AS_OF_TIME
) -> DataFrame:
    """Return a point-in-time snapshot of the timetable, with each row's origin in ``basis``.

    Uses the after image of a trip's last change up to ``at``, falling back to the before image of
    its first later change. Trips with no changes are returned as stored.
    """
    station = Station.open(spark, source)
    changes = filter_valid_changes(station["trip_changes"])
    candidate_state = """
        if(is_past,
           struct('LAST_CHANGE' AS basis, trans_action != 'DELETE' AS existed, new_row AS image),
           struct('NEXT_CHANGE' AS basis, trans_action != 'INSERT' AS existed, old_row AS image))"""
    priority = "struct(is_past, if(is_past, change_seq, ~change_seq))"
    reconstructed = (
        changes.withColumn("is_past", F.col("changed_at") <= moment(at))
        .groupBy("trip_id")
        .agg(F.expr(f"max_by({candidate_state}, {priority}) AS closest"))
        .filter("closest.existed")
        .select("trip_id", "closest.image.*", "closest.basis")
    )
    unchanged = station["trips"].join(
        changes.select("trip_id").distinct(), "trip_id", "left_anti"
    )
    return reconstructed.unionByName(unchanged.selectExpr("*", "'STORED' AS basis"))


def audit_chain_breaks(spark: SparkSession, source: str) -> DataFrame:
    """Find changes inconsistent with the previous change, which indicates missing rows or clock skew."""
    changes, order = _read_changes_with_order(
        spark,
        source,
        "trans_action",
        "changed_at",
        "struct(old_row.*) AS old_row",
        "struct(new_row.*) AS new_row",
    )
    change = F.struct("change_seq", "trans_action", "changed_at", "new_row")
    problem_expr = """
        CASE WHEN trans_action = 'INSERT' AND previous.trans_action != 'DELETE'
                 THEN 'INSERT_OF_LIVE_TRIP'
             WHEN trans_action != 'INSERT' AND previous.trans_action = 'DELETE'
                 THEN 'CHANGE_AFTER_DELETE'
             WHEN trans_action != 'INSERT' AND old_row != previous.new_row THEN 'IMAGE_MISMATCH'
             WHEN changed_at < previous.changed_at THEN 'CLOCK_BACKWARDS' END"""
    return (
        order.earlier(changes, previous=nearest_non_null(change))
        .selectExpr(
            "change_seq",
            "trip_id",
            "previous.change_seq AS previous_seq",
            f"{problem_expr} AS problem",
        )
        .filter("problem IS NOT NULL")
    )


def status_transition_stats(spark: SparkSession, source: str) -> DataFrame:
    """Count each status transition and compute the median time spent in the previous status."""
    transition_key = ["from_status", "to_status"]
    changes, order = _read_changes_with_order(
        spark,
        source,
        "trans_action",
        "changed_at",
        "upper(old_row.trip_status) AS from_status",
        "upper(new_row.trip_status) AS to_status",
    )
    status_changes = changes.filter(
        "trans_action = 'INSERT' OR (trans_action = 'UPDATE' AND from_status != to_status)"
    )
    seconds_in_status = seconds_between(F.col("since"), F.col("changed_at"))
    transitions = materialize(
        order.earlier(status_changes, since=nearest_non_null(F.col("changed_at")))
        .filter("trans_action = 'UPDATE'")
        .select(*transition_key, "trip_id", seconds_in_status.alias("stay"))
    )
    counts = transitions.groupBy(*transition_key).agg(
        F.count("*").alias("move_count"),
        F.count_distinct("trip_id").alias("trip_count"),
        F.count("stay").alias("timed_count"),
    )
    stats = counts.join(
        exact_median(transitions, transition_key, "stay"), transition_key, "left"
    )
    return stats.selectExpr(*counts.columns, "double(median) / 3600 AS median_hours")


def _read_changes_with_order(
    spark: SparkSession, source: str, *columns: str
) -> tuple[DataFrame, GroupOrder]:
    """Return the deduplicated changes with the given columns, and their per-trip ordering."""
    feed = filter_valid_changes(Station.open(spark, source)["trip_changes"])
    changes = feed.selectExpr("change_seq", "trip_id", *columns).distinct()
    return changes, GroupOrder(feed, ["trip_id"], ["change_seq"])


def _append_audit_records(release: Release, feed: DataFrame) -> None:
    new_changes = filter_valid_changes(feed).distinct()
    if AUDITED_CHANGES in release.station:
        new_changes = new_changes.join(
            release.station[AUDITED_CHANGES], "change_seq", "left_anti"
        )
    audited = append_audit(release, new_changes, "change_seq")
    release.append(AUDITED_CHANGES, audited.select("change_seq"))
