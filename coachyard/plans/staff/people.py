"""Cross-row data quality checks for shifts, reporting lines and leave."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coachyard.defaults import RUN_TIME
from coachyard.functions.times import seconds_between
from coachyard.operators.graphs import resolve_hierarchy
from coachyard.operators.ordering import GroupOrder, running_max
from coachyard.schema.tables import (
    DRIVER_LISTS,
    LEAVE_APPLICATIONS,
    LEAVE_CREDITS,
    STAFFS,
)
from coachyard.sources.scratch import materialize
from coachyard.sources.staged import get_first_valid_rows, read_loaded_or_staged
from coachyard.sources.station import Station, load_table


def driver_shift_overlaps(spark: SparkSession, source: str) -> DataFrame:
    """Find shifts that overlap an earlier shift of the same bus driver."""
    staged_rows = load_table(spark, source, "staged_rows")
    shifts = get_first_valid_rows(staged_rows, DRIVER_LISTS, RUN_TIME).filter(
        "end_time > start_time"
    )
    shifts = materialize(shifts)
    shift_order = GroupOrder(shifts, ["driver_id"], ["start_time", "trip_id"])
    overlap = seconds_between(F.col("start_time"), F.least("busy_until", "end_time"))
    return (
        shift_order.earlier(shifts, busy_until=running_max(F.col("end_time")))
        .filter("start_time < busy_until")
        .select(
            "driver_id",
            "trip_id",
            "start_time",
            "busy_until",
            overlap.cast("bigint").alias("overlap_seconds"),
        )
    )


def staff_reporting_lines(spark: SparkSession, source: str) -> DataFrame:
    """Resolve each employee's root manager, depth and team size; flag broken or cyclic chains."""
    staff = get_first_valid_rows(
        load_table(spark, source, "staged_rows"), STAFFS, RUN_TIME
    )
    edges = staff.selectExpr("staff_id AS node", "manager_id AS parent")
    return resolve_hierarchy(edges).selectExpr(
        "node AS staff_id",
        "parent AS manager_id",
        "state AS chain_state",
        "root AS head_id",
        "int(depth) AS depth",
        "descendants AS team_size",
    )


def leave_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Find mismatches between used credits and approved days per employee, leave type and year.

    Leave is attributed to its start year. ``used_credits`` is null if no credit record exists.
    """
    station = Station.open(spark, source)
    approved_leave = (
        read_loaded_or_staged(station, LEAVE_APPLICATIONS, RUN_TIME)
        .filter("upper(leave_application_status) = 'APPROVED'")
        .withColumn("leave_credit_year", F.year("from_date"))
        .groupBy(*LEAVE_CREDITS.key)
        .agg(F.sum("total_days").alias("approved_days"))
    )
    return (
        read_loaded_or_staged(station, LEAVE_CREDITS, RUN_TIME)
        .join(approved_leave, LEAVE_CREDITS.key, "full")
        .fillna(0, ["approved_days"])
        .filter("used_credits IS DISTINCT FROM approved_days")
        .select(*LEAVE_CREDITS.key, "used_credits", "approved_days")
    )
