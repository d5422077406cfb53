"""Row-level data quality checks.

Redelivered rows are deduplicated in the small set of violations, not in the large staged input.
A null, or a value that does not fit its column type, is reported only by its dedicated check.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coachyard.defaults import RUN_TIME
from coachyard.functions.money import TOTAL_TYPE
from coachyard.functions.times import seconds_between
from coachyard.schema.model import Table
from coachyard.schema.tables import (
    DECLARED_TABLES,
    DRIVER_LISTS,
    LEAVE_CREDITS,
    TICKET_EXTENSIONS,
)
from coachyard.sources.staged import (
    ensure_parallelism,
    read_staged,
    explode_staged_fields,
)
from coachyard.sources.station import Station

STAGED_ORIGIN_EXPRS = ["'staged' AS origin", "string(row_id) AS row_key"]


def stored_origin_exprs(table: Table) -> list[str]:
    return ["'stored' AS origin", f"{table.key_text} AS row_key"]


def check_not_null(spark: SparkSession, source: str) -> DataFrame:
    """Find required fields that are omitted, null or empty in staged rows."""
    staged_rows = ensure_parallelism(Station.open(spark, source)["staged_rows"])
    cause_sql = "CASE WHEN NOT given THEN 'OMITTED' WHEN raw = '' THEN 'EMPTY' ELSE 'EXPLICIT_NULL' END"
    return (
        explode_staged_fields(staged_rows, RUN_TIME, lambda field: field.required)
        .filter("text IS NULL")
        .selectExpr("row_id", "table_name", "column_name", f"{cause_sql} AS cause")
        .distinct()
    )


def check_value_ranges(spark: SparkSession, source: str) -> DataFrame:
    """Find staged values that are malformed, too long or too large for their column."""
    return (
        explode_staged_fields(
            ensure_parallelism(Station.open(spark, source)["staged_rows"]), RUN_TIME
        )
        .filter("problem IS NOT NULL")
        .selectExpr(
            "row_id",
            "table_name",
            "column_name",
            "problem",
            "length(text) AS text_length",
        )
        .distinct()
    )


def check_non_negative(spark: SparkSession, source: str) -> DataFrame:
    """Find stored and staged values that violate a non-negative constraint."""
    station = Station.open(spark, source)
    staged_violations = (
        explode_staged_fields(
            station["staged_rows"], RUN_TIME, lambda field: field.non_negative
        )
        .filter("problem IS NULL")
        .selectExpr(
            "table_name",
            "column_name",
            *STAGED_ORIGIN_EXPRS,
            f"try_cast(text AS {TOTAL_TYPE}) AS found_value",
        )
        .filter("found_value < 0")
        .distinct()
    )
    stored_violations = (
        station[table.name]
        .filter(f"{field.name} < 0")
        .selectExpr(
            f"'{table.name}'",
            f"'{field.name}'",
            *stored_origin_exprs(table),
            f"cast({field.name} AS {TOTAL_TYPE})",
        )
        for table in DECLARED_TABLES
        for field in table.fields
        if field.non_negative and table.name in station
    )
    return reduce(DataFrame.union, stored_violations, staged_violations)


def check_extension_dates(spark: SparkSession, source: str) -> DataFrame:
    """Find stored and staged ticket extensions that end before they start."""
    station = Station.open(spark, source)
    table = TICKET_EXTENSIONS
    stored_violations = station[table.name].filter(f"NOT ({table.check.condition()})")
    staged_violations = _find_staged_violations(station, table).selectExpr(
        *STAGED_ORIGIN_EXPRS, *table.check.columns
    )
    return stored_violations.selectExpr(
        *stored_origin_exprs(table), *table.check.columns
    ).union(staged_violations.distinct())


def check_leave_balances(spark: SparkSession, source: str) -> DataFrame:
    """Find staged leave credits whose used and remaining days don't add up to the total."""
    violations = _find_staged_violations(Station.open(spark, source), LEAVE_CREDITS)
    return violations.selectExpr(
        "row_id",
        "staff_id",
        *LEAVE_CREDITS.check.columns,
        "used_credits + remaining_credits - total_credits AS difference",
    ).distinct()


def check_driver_shifts(spark: SparkSession, source: str) -> DataFrame:
    """Find staged driver shifts longer than twelve hours."""
    violations = _find_staged_violations(Station.open(spark, source), DRIVER_LISTS)
    duration = seconds_between(F.col("start_time"), F.col("end_time")).cast("bigint")
    return violations.select(
        "row_id", *DRIVER_LISTS.key, duration.alias("shift_seconds")
    ).distinct()


def _find_staged_violations(station: Station, table: Table) -> DataFrame:
    staged_rows = read_staged(station["staged_rows"], table, RUN_TIME)
    return staged_rows.filter(f"NOT ({table.check.condition()})")
