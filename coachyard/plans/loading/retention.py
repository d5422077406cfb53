"""Data retention jobs: full station snapshots and archival of finished trips."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coachyard.defaults import REPORTS_START, RUN_TIME, RUN_USER
from coachyard.functions.money import TOTAL_TYPE
from coachyard.functions.statuses import CANCELLED, ENDED, trip_has_status
from coachyard.functions.times import DatetimeLike, moment
from coachyard.operators.audit import append_audit, with_audit_metadata
from coachyard.operators.changes import to_change_records
from coachyard.schema.model import Table
from coachyard.schema.tables import DRIVER_LISTS, STORED_TABLES, TABLES, TRIPS
from coachyard.sources.releases import JobOutput, Release
from coachyard.sources.station import Station, archive_of

CONTROL_COLUMNS = {
    "companies": "company_revenue",
    "buses": "travelled_distance",
    "trips": "distance",
    "tickets": "price",
    "payments": "payment_amount",
    "ticket_extensions": "extension_fees",
    "refunds": "refund_amount",
}
ARCHIVED_TABLES = (
    "trips",
    "tickets",
    "booking_details",
    "bookings",
    "payments",
    "ticket_extensions",
    "refunds",
)


def write_station_snapshot(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Copy the station's tables into one self-contained directory and return control totals.

    Totals are computed by reading the nine stored tables back from the snapshot.
    """
    station = Station.open(spark, source)

    def write(release: Release) -> None:
        existing_tables = [
            name for name in (*TABLES, *map(archive_of, TABLES)) if name in station
        ]
        release.concurrently(
            *(partial(release.replace, name, station[name]) for name in existing_tables)
        )

    snapshot = JobOutput(station, output, "write_station_snapshot").publish(write)
    return reduce(
        DataFrame.union,
        (_compute_control_totals(snapshot, table) for table in STORED_TABLES),
    )


def archive_old_trips(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    before: DatetimeLike = REPORTS_START,
    run_time: DatetimeLike = RUN_TIME,
    user: str = RUN_USER,
) -> DataFrame:
    """Move old finished trips, and rows related only to them, to ``archived_<table>``.

    To preserve referential integrity, no retained row references an archived one, so any loaded
    driver shifts are archived with their trip. Returns the key of every archived row.
    """
    station = Station.open(spark, source)
    shift_tables = [DRIVER_LISTS.name] if DRIVER_LISTS.name in station else []

    def write(release: Release) -> None:
        def archive(name: str, rows: DataFrame) -> DataFrame:
            return release.append(
                archive_of(name), rows.selectExpr(*TABLES[name].columns)
            )

        def remove_archived(name: str, archived: DataFrame) -> DataFrame:
            return release.replace(
                name, station[name].join(archived, TABLES[name].key, "left_anti")
            )

        def archive_parents(
            name: str, archived_children: DataFrame, retained_children: DataFrame
        ) -> None:
            key = TABLES[name].key
            referenced_keys = retained_children.select(key).distinct()
            unreferenced_keys = (
                archived_children.select(key)
                .distinct()
                .join(referenced_keys, key, "left_anti")
            )
            archived_parents = archive(name, station[name].join(unreferenced_keys, key))
            retained_parents = remove_archived(name, archived_parents)
            if name == "bookings":
                archive_parents("payments", archived_parents, retained_parents)

        def archive_sales(tickets: DataFrame) -> None:
            sold_lines = station["booking_details"].join(
                tickets, "ticket_id", "left_semi"
            )
            archived_lines = archive("booking_details", sold_lines)
            retained_lines = remove_archived("booking_details", archived_lines)
            parent_tables = ("bookings", "ticket_extensions", "refunds")
            release.concurrently(
                *(
                    partial(archive_parents, name, archived_lines, retained_lines)
                    for name in parent_tables
                )
            )

        def archive_trip_children(name: str) -> None:
            remove_archived(
                name, archive(name, station[name].join(trips, "trip_id", "left_semi"))
            )

        is_archivable = trip_has_status(ENDED, CANCELLED) & (
            F.col("trip_date_time") < moment(before)
        )
        trips = archive("trips", station["trips"].filter(is_archivable))
        tickets = archive(
            "tickets", station["tickets"].join(trips, "trip_id", "left_semi")
        )
        deletions = with_audit_metadata(
            to_change_records(trips, TRIPS, "DELETE"), run_time, user
        )
        release.concurrently(
            partial(archive_sales, tickets),
            *(partial(archive_trip_children, name) for name in shift_tables),
            partial(remove_archived, "trips", trips),
            partial(remove_archived, "tickets", tickets),
            partial(append_audit, release, deletions, "trip_id"),
        )

    job_output = JobOutput(
        station,
        output,
        "archive_old_trips",
        before=before,
        run_time=run_time,
        user=user,
    )
    published = job_output.publish(write)
    archived_keys = (
        published.written(archive_of(name)).selectExpr(
            f"'{name}' AS table_name", f"{TABLES[name].key_text} AS row_key"
        )
        for name in (*ARCHIVED_TABLES, *shift_tables)
    )
    return reduce(DataFrame.union, archived_keys)


def _compute_control_totals(snapshot: Station, table: Table) -> DataFrame:
    column = CONTROL_COLUMNS.get(table.name)
    control_total_sql = f"zeroifnull(sum({column}))" if column else "NULL"
    return snapshot[table.name].selectExpr(
        f"'{table.name}' AS table_name",
        "count(*) AS row_count",
        f"min({table.columns[0]}) AS min_id",
        f"max({table.columns[0]}) AS max_id",
        f"cast({control_total_sql} AS {TOTAL_TYPE}) AS control_total",
    )
