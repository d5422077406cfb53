"""Jobs that ingest raw staged rows into their tables. Rejected rows go to ``quarantine``.

Jobs that write output read from ``staged``, by default the source's ``staged_rows`` feed. Their
output can be the source for the next batch.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coachyard.defaults import RUN_TIME, RUN_USER
from coachyard.functions.times import DatetimeLike
from coachyard.operators.admission import LOADED, check_key_constraints
from coachyard.operators.audit import append_audit, with_audit_metadata
from coachyard.operators.changes import to_change_records
from coachyard.operators.edits import insert_rows, upsert_rows
from coachyard.schema.model import Table
from coachyard.schema.tables import DECLARED_TABLES, MEMBERS, TICKETS, TRIPS
from coachyard.sources.releases import JobOutput, Release
from coachyard.sources.scratch import materialize
from coachyard.sources.staged import (
    QUARANTINE_COLUMNS,
    SOUND,
    classify_staged_rows,
    ensure_parallelism,
    read_staged,
    typed_column_exprs,
)
from coachyard.sources.station import Station


def read_staged_members(
    spark: SparkSession, source: str, *, run_time: DatetimeLike = RUN_TIME
) -> DataFrame:
    """Cast staged member rows to their declared types, filling defaults and nulling invalid values."""
    rows = read_staged(Station.open(spark, source)["staged_rows"], MEMBERS, run_time)
    return (
        rows.filter("outcome != 'UNREADABLE'")
        .selectExpr("row_id", *MEMBERS.columns, "defaulted_columns", "misfit_columns")
        .distinct()
    )


def load_station_tables(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    staged: str | None = None,
    run_time: DatetimeLike = RUN_TIME,
    user: str = RUN_USER,
    copy_stored: bool = True,
) -> DataFrame:
    """Load staged rows into all 22 tables, enforcing all constraints, and return each row's outcome.

    New trips are audited. With ``copy_stored=False`` only the new rows are written, and the output
    references existing data in place. This keeps small incremental loads into large tables cheap.
    """
    station = Station.open(spark, source)
    feed = station.feed("staged_rows", staged)

    def validate_rows() -> DataFrame:
        rows = classify_staged_rows(
            ensure_parallelism(feed.rows.distinct(), scan=feed.rows), run_time
        )
        rows = materialize(
            rows.select(*QUARANTINE_COLUMNS, "texts", "row_key", "parents")
        )
        validated = check_key_constraints(station, rows, DECLARED_TABLES).selectExpr(
            "row_id",
            "table_name",
            "outcome",
            f"if(outcome = '{LOADED}', NULL, payload) AS payload",
            "texts",
            f"if(outcome = '{LOADED}', table_name, 'quarantine') AS destination",
        )
        return materialize(
            validated.hint("rebalance", "destination"), partition_by="destination"
        )

    def write(release: Release) -> None:
        def get_accepted_rows(table: Table) -> DataFrame:
            return validated.filter(f"destination = '{table.name}'").selectExpr(
                *typed_column_exprs(table)
            )

        def append_accepted_rows(table: Table) -> None:
            rows = get_accepted_rows(table)
            if table.name in station:
                rows = rows.to(station[table.name].schema)
            release.append(table.name, rows)

        tables_to_copy = [
            table.name
            for table in DECLARED_TABLES
            if copy_stored and table.name in station
        ]
        copy_tasks = (
            partial(release.replace, name, station[name]) for name in tables_to_copy
        )
        validated, *_ = release.concurrently(validate_rows, *copy_tasks)
        trip_inserts = with_audit_metadata(
            to_change_records(get_accepted_rows(TRIPS), TRIPS, "INSERT"), run_time, user
        )
        rejected = validated.filter("destination = 'quarantine'").select(
            *QUARANTINE_COLUMNS
        )
        outcomes = validated.select("row_id", "table_name", "outcome")
        release.concurrently(
            lambda: append_audit(release, trip_inserts, "trip_id"),
            lambda: release.append("quarantine", rejected),
            lambda: release.replace("load_outcomes", outcomes),
            *(partial(append_accepted_rows, table) for table in DECLARED_TABLES),
        )

    parameters = dict(feed=feed.version, run_time=run_time, user=user)
    job_output = JobOutput(station, output, "load_station_tables", **parameters)
    return job_output.publish(write).written("load_outcomes")


def insert_trips(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    staged: str | None = None,
    run_time: DatetimeLike = RUN_TIME,
    user: str = RUN_USER,
) -> DataFrame:
    """Insert and audit the staged trips that are valid, new and reference an existing bus."""
    station = Station.open(spark, source)
    feed = station.feed("staged_rows", staged)

    def write(release: Release) -> None:
        rows = materialize(read_staged(feed.rows.distinct(), TRIPS, run_time))
        valid_rows = rows.filter(f"outcome = '{SOUND}'")
        result = insert_rows(station, TRIPS, valid_rows, run_time)
        failed_inserts = valid_rows.drop("outcome").join(
            result.rejects.select("row_id", "outcome"), "row_id"
        )
        rejected = rows.filter(f"outcome != '{SOUND}'").unionByName(failed_inserts)
        release.concurrently(
            lambda: release.replace("trips", result.table),
            lambda: release.append("quarantine", rejected.select(*QUARANTINE_COLUMNS)),
            lambda: append_audit(
                release, with_audit_metadata(result.changes, run_time, user), "trip_id"
            ),
        )

    job_output = JobOutput(
        station, output, "insert_trips", feed=feed.version, run_time=run_time, user=user
    )
    return job_output.publish(write).written("trips")


def upsert_tickets(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    staged: str | None = None,
) -> DataFrame:
    """Upsert new and repriced staged tickets, keeping the latest valid row for each ticket."""
    station = Station.open(spark, source)
    feed = station.feed("staged_rows", staged)

    def write(release: Release) -> None:
        trips = station["trips"].selectExpr("trip_id", "true AS has_trip")
        outcome_sql = (
            f"if(outcome = '{SOUND}' AND has_trip IS NULL, 'NO_PARENT', outcome)"
        )
        rows = materialize(
            read_staged(feed.rows.distinct(), TICKETS, RUN_TIME)
            .join(trips, "trip_id", "left")
            .withColumn("outcome", F.expr(outcome_sql))
        )
        latest_tickets = (
            rows.filter(f"outcome = '{SOUND}'")
            .groupBy("ticket_id")
            .agg(F.max_by(F.struct(*TICKETS.attributes), "row_id").alias("latest"))
            .select("ticket_id", "latest.*")
        )
        rejected = rows.filter(f"outcome != '{SOUND}'")
        release.concurrently(
            lambda: release.replace(
                "tickets", upsert_rows(station, TICKETS, latest_tickets)
            ),
            lambda: release.append("quarantine", rejected.select(*QUARANTINE_COLUMNS)),
        )

    job_output = JobOutput(station, output, "upsert_tickets", feed=feed.version)
    return job_output.publish(write).written("tickets")
